"""Weighted mixing of data sources.

Each source's documents are put in a seeded random order, repeated for as many epochs as its target
requires and split into blocks of equal word count. A hypergeometric splitting tree divides these
exact block quotas among the output shards. Each shard takes its own slice of a permutation of each
source's blocks and shuffles it locally, which approximates a global shuffle without running one.
Planning uses SQL expressions on ids and sizes; texts are shuffled only when the plan is applied.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from quillprint.errors import InputError
from quillprint.llm.documents import (
    TEXT,
    join_to_documents,
    document_key,
    temp_column_name,
    with_duplicate_index,
)
from quillprint.llm.expressions import words
from quillprint.llm.hypergeometric import split_quotas
from quillprint.operators.skew import look_up, salt_expr
from quillprint.session import store

MIN_SHARDS = 16
BLOCKS_PER_SHARD = 512

_COPIES_AT_ONCE = 4096
_DOCUMENT = document_key("CAST(source AS string)")
# A prime larger than any quota, so multiplying by it permutes the integers modulo the quota.
_PRIME = 2**61 - 1


@dataclass(frozen=True)
class MixConfig:
    """Sampling and sharding settings for a mix.

    Attributes:
        volume: the word count of the mix, as a multiple of the corpus word count.
        max_epochs: the cap on a source's contribution, as a multiple of its word count. Any excess
            is redistributed among the other sources by weight.
        block_words: the block size in words. A document belongs to the block in which it starts.
        shards: the number of output shards; by default, enough for ``BLOCKS_PER_SHARD`` per shard.
        exact: whether to truncate a source's last sampled document to meet the target exactly.
            Otherwise it is included in full if at least half of it fits.
        seed: the seed for all random choices.
    """

    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    shards: int | None = None
    exact: bool = False
    seed: int = 0

    def __post_init__(self):
        counts = (
            self.max_epochs,
            self.block_words,
            1 if self.shards is None else self.shards,
        )
        if self.volume < 0 or min(counts) < 1:
            raise InputError(
                "A recipe needs a volume of at least 0 and counts of at least 1."
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    Attributes:
        sizes: per input row, its unique ``document`` key, its ``origin`` and its ``size`` in words.
        sources: per ``origin`` (a struct wrapping the source), its ``weight``, ``source_size``,
            ``target`` in words and quota of ``blocks``.
        draws: per sampled ``document`` and ``epoch``, the ``shard``, the ``position`` within it and
            the number of words ``taken``.
        repeated: each ``document`` key shared by duplicate rows. The unique keys of those rows also
            incorporate their duplicate index.
    """

    sizes: DataFrame
    sources: DataFrame
    draws: DataFrame
    repeated: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's size, source size and target, words sampled and output positions."""
        usage_by_document = self.draws.groupBy("document").agg(
            expr("sum(taken) AS taken"),
            expr("sort_array(collect_list((shard, position))) AS places"),
        )
        with_source_stats = look_up(self.sizes, self.sources, ["origin"], "document")
        return with_source_stats.join(usage_by_document, "document", "left").selectExpr(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "coalesce(places, array()) AS places",
        )

    def apply(
        self, docs: DataFrame, place: str | None = None, gather: bool = True
    ) -> DataFrame:
        """Return one row of ``docs`` per draw, partitioned by shard and in shuffled order.

        ``place`` names an optional output struct column with the shard, position and words taken.
        Texts are never truncated, even when an exact mix counts only their first words. With
        ``gather=False``, rows are not repartitioned by shard, which avoids a shuffle of the texts;
        each partition is then a sample of the mix, sorted in mix order.
        """
        placement_col = place or temp_column_name()
        placements = self.draws.select(
            "document", struct("shard", "position", "taken").alias(placement_col)
        )
        if self.repeated.isEmpty():
            sampled = join_to_documents(docs, placements, "inner", _DOCUMENT)
        else:
            key = temp_column_name()
            sampled = join_to_documents(
                _with_plan_key(docs, self.repeated, key), placements, "inner", key
            ).drop(key)
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        mixed = (
            sampled.repartitionById(num_partitions, col(placement_col)["shard"])
            if gather
            else sampled
        )
        mixed = mixed.sortWithinPartitions(placement_col)
        return mixed if place else mixed.drop(placement_col)


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Build a weight column from a mapping of source names. Unlisted sources get weight 0."""
    cases = [
        when(col("source").eqNullSafe(name), value) for name, value in weights.items()
    ]
    return coalesce(*cases, lit(0))


def round_robin_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    index_expr = "row_number() OVER (ORDER BY source NULLS LAST) - 1"
    return array(*map(lit, weights))[expr(index_expr) % len(weights)]


def plan_mix(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of documents by ``source``, where ``weight`` is an expression over that column.

    A single task allocates the targets and handles the root of the splitting tree, holding only a
    few values per source. Each source's documents are distributed across many tasks.

    Null is treated as a separate source, and sources without a positive weight are not sampled.
    Neither are documents without words, including null texts. Null ids are preserved. Duplicate
    rows are counted and sampled individually. Ties in the random order are broken by id, so the
    plan is deterministic. Texts are counted in full regardless of length. Other columns are
    ignored, and empty input produces an empty mix.
    """
    row_sizes = docs.selectExpr(
        f"{_DOCUMENT} AS document",
        "named_struct('source', CAST(source AS string)) AS origin",
        f"CAST(size({words(TEXT)}) AS long) AS size",
    )
    row_counts = store(
        row_sizes.groupBy(row_sizes.columns).agg(count("*").alias("n_rows")), "sizes"
    )
    sizes = row_counts.filter("n_rows = 1").drop("n_rows")
    duplicates = row_counts.filter("n_rows > 1")
    if not duplicates.isEmpty():
        sizes = sizes.unionByName(store(_explode_duplicates(duplicates), "sizes"))
    sources = store(_allocate_targets(sizes, weight, config), "sources")
    total_blocks = sources.agg(F.sum("blocks")).first()[0] or 0
    shards = config.shards or max(MIN_SHARDS, -(-total_blocks // BLOCKS_PER_SHARD))
    assignments = _assign_documents_to_blocks(sizes, sources, config).join(
        _assign_blocks_to_shards(sources, shards, config.seed),
        ["source_index", "block"],
    )
    shard_window = f"PARTITION BY shard ORDER BY xxhash64({config.seed:d}, epoch, document), document"
    draws = assignments.selectExpr(
        "document",
        "epoch",
        "shard",
        f"row_number() OVER ({shard_window}) - 1L AS position",
        "taken",
    )
    return MixPlan(sizes, sources, store(draws, "draws"), duplicates.select("document"))


def _make_duplicate_key(document: Column, number: str) -> Column:
    return document.withField("text_hash", xxhash64(document["text_hash"], number))


def _explode_duplicates(duplicates: DataFrame) -> DataFrame:
    """Explode each document into ``n_rows`` uniquely keyed rows, splitting large groups across tasks."""
    parallelism = duplicates.sparkSession.sparkContext.defaultParallelism
    chunk_starts = expr(f"explode(sequence(0L, n_rows - 1, {_COPIES_AT_ONCE}L))")
    duplicate_indices = expr(
        f"explode(sequence(first, least(first + {_COPIES_AT_ONCE}, n_rows) - 1))"
    )
    return (
        duplicates.withColumn("first", chunk_starts)
        .repartition(parallelism, "document", "first")
        .withColumn("number", duplicate_indices)
        .select(
            _make_duplicate_key(col("document"), "number").alias("document"),
            "origin",
            "size",
        )
    )


def _with_plan_key(docs: DataFrame, duplicate_keys: DataFrame, key: str) -> DataFrame:
    """Add a column named ``key`` with each row's join key in the plan."""
    unique_rows = join_to_documents(
        docs, duplicate_keys, "left_anti", _DOCUMENT
    ).withColumn(key, expr(_DOCUMENT))
    duplicates = with_duplicate_index(
        join_to_documents(docs, duplicate_keys, "left_semi", _DOCUMENT), _DOCUMENT, key
    )
    return unique_rows.union(
        duplicates.withColumn(key, _make_duplicate_key(expr(_DOCUMENT), key))
    )


def _allocate_targets(sizes: DataFrame, weight: Column, config: MixConfig) -> DataFrame:
    """Allocate the total volume to sources by weight, subject to each source's cap (water-filling).

    Sources reach their caps in order of words per unit of weight. For each source, assuming that
    all earlier ones are capped gives a candidate level in words per unit of weight. The maximum
    candidate is the actual level.
    """
    source_stats = (
        sizes.groupBy("origin")
        .agg(expr("sum(size) AS source_size"))
        .select("*", "origin.source")
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn(
            "most", expr(f"IF(weight > 0, {config.max_epochs:d} * source_size, 0)")
        )
    )
    order_by = "ORDER BY try_divide(most, weight), origin"
    levels = source_stats.selectExpr(
        "*",
        f"row_number() OVER ({order_by}) - 1 AS source_index",
        f"""try_divide(
            {config.volume}D * sum(source_size) OVER () - (sum(most) OVER ({order_by}) - most),
            sum(weight) OVER (ORDER BY try_divide(most, weight) DESC, origin DESC)) AS level""",
    )
    targets = levels.withColumn(
        "target", expr("least(most, weight * max(level) OVER ())")
    )
    return targets.selectExpr(
        "origin",
        "source_index",
        "weight",
        "source_size",
        "target",
        f"ceil(round(target) / {config.block_words:d}) AS blocks",
    )


def _assign_documents_to_blocks(
    sizes: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Assign a block to each (document, epoch) pair that falls within its source's target."""
    salted = sizes.filter("size > 0").withColumn(
        "part", expr(salt_expr(str(config.seed), "document"))
    )
    part_sizes = salted.groupBy("origin", "part").agg(F.sum("size").alias("n"))
    part_offsets = part_sizes.selectExpr(
        "origin",
        "part",
        "sum(n) OVER (PARTITION BY origin ORDER BY part) - n AS before",
    )
    part_window = f"PARTITION BY origin, part ORDER BY xxhash64({config.seed:d}, document), document"
    with_offsets = salted.join(
        part_offsets.join(sources, "origin"), ["origin", "part"]
    ).selectExpr("*", f"before + sum(size) OVER ({part_window}) - size AS offset")
    with_epochs = (
        with_offsets.withColumn(
            "epoch", explode(expr(f"sequence(0, {config.max_epochs - 1:d})"))
        )
        .withColumn("start", expr("epoch * source_size + offset"))
        .withColumn("room", expr("CAST(round(target) AS long) - start"))
    )
    taken_expr = (
        "least(size, room)" if config.exact else "IF(2 * room >= size, size, 0)"
    )
    return with_epochs.selectExpr(
        "document",
        "epoch",
        "source_index",
        f"start DIV {config.block_words:d} AS block",
        f"{taken_expr} AS taken",
    ).filter("taken > 0")


def _assign_blocks_to_shards(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """Assign each block to a shard. A source's i-th draw maps to block (a * i + b) mod quota."""
    quotas = sources.selectExpr("source_index", "blocks AS quota")
    shard_quotas = store(split_quotas(sources, shards, seed), "quotas")
    parallelism = sources.sparkSession.sparkContext.defaultParallelism
    draws = (
        look_up(shard_quotas, quotas, ["source_index"], "shard")
        .repartition(parallelism, "shard", "source_index")
        .selectExpr("*", "explode(sequence(first, first + blocks - 1)) AS draw")
    )
    affine_expr = (
        f"CAST(draw AS decimal(18)) * {_PRIME}BD + xxhash64({seed:d}, source_index)"
    )
    # The shard quotas explode to one row per block, so their small size estimate must not trigger a broadcast.
    return draws.selectExpr(
        "source_index", f"CAST(pmod({affine_expr}, quota) AS long) AS block", "shard"
    ).hint("merge")
