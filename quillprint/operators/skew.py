"""Join, filter and window helpers that tolerate heavily skewed keys."""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    spark_partition_id,
)

from quillprint.functions import named_columns
from quillprint.session import materialize, store

BROADCAST_BYTES = 128 * 2**20
# Maximum number of keys per Bloom filter; a full filter takes about 100 MB.
FILTER_KEYS = 50_000_000
SALTS = 1024
# Target bytes sorted per join task, using the same conservative size estimate as for broadcasts.
JOINED_BYTES = 256 * 2**20

# Conservative estimates: bytes per cell of a broadcast hash table, and in-memory expansion of files.
_CELL_BYTES = 32
_DECOMPRESSION_MARGIN = 32
_SPLIT_BYTES = 32 * 2**20
_KEY_RANGES = 32
# The false positive rate is about 1% for a full filter, and a few per million with this slack.
_BLOCK_KEYS = 48
_BLOCK_WORDS = 8
_FILTER_SLACK = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    Runs a job to measure the size, unless the plan statistics are so far below the limit that
    Spark would broadcast it automatically.
    """
    if _get_plan_size_bytes(df) * _DECOMPRESSION_MARGIN <= BROADCAST_BYTES:
        return True
    return _measure_size_bytes(df) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if it is small enough.

    Otherwise the join shuffles, and adaptive query execution (AQE) splits the skewed partitions of
    the other side. That requires ``df`` to be a scan or a checkpoint, not an aggregate on the key.
    """
    return broadcast(df) if fits_broadcast(df) else df


def row_count_fits_broadcast(df: DataFrame, rows: int) -> bool:
    """Like ``fits_broadcast``, for a numeric DataFrame whose row count (``rows``) is known."""
    return rows * len(df.columns) * _CELL_BYTES <= BROADCAST_BYTES


def matching(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Semi-join ``rows`` to ``others`` on an integer key.

    Nothing is shuffled if the keys fit in a broadcast. Otherwise a Bloom filter drops nearly all
    non-matching rows before the shuffle.
    """
    keys = others.select(key)
    if fits_broadcast(keys):
        return rows.join(broadcast(keys), key, "left_semi")
    return bloom_prefilter(rows, keys, key).join(keys, key, "left_semi")


def bloom_prefilter(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Keep the ``rows`` whose integer key may occur in ``others``, without shuffling them.

    Uses a Bloom filter sized from the key count, with a false positive rate of up to 1%. If there
    are too many keys for one broadcast, they are split into ranges, and each range is filtered and
    stored in turn. If the rows are roughly clustered by key, each pass reads only its own files.
    """
    return split_by_bloom_filter(rows, others, key)[0]


def split_by_bloom_filter(
    rows: DataFrame, others: DataFrame, key: str
) -> tuple[DataFrame, Iterator[DataFrame]]:
    """Return the ``bloom_prefilter`` result and a lazy iterator over batches of the rejected rows."""
    key_count = others.count()
    num_passes = math.ceil(key_count / FILTER_KEYS)
    capacity = min(_FILTER_SLACK * key_count, FILTER_KEYS)

    def apply_filter(how: str, in_range: Column = lit(True)) -> DataFrame:
        return _join_bloom_filter(
            rows.filter(in_range), others.filter(in_range), key, capacity, how
        )

    if num_passes <= 1:
        return apply_filter("left_semi"), iter([apply_filter("left_anti")])
    quantiles = [i / num_passes for i in range(1, num_passes)]
    min_key, split_points, max_key = others.agg(
        F.min(key), percentile_approx(key, quantiles), F.max(key)
    ).first()
    bounds = sorted({min_key, *split_points, max_key + 1})
    ranges = [col(key).between(start, end - 1) for start, end in pairwise(bounds)]
    candidates = reduce(
        DataFrame.union,
        (store(apply_filter("left_semi", r), "matches") for r in ranges),
    )
    out_of_range = rows.filter(~col(key).between(min_key, max_key).eqNullSafe(True))
    return candidates, chain(
        [out_of_range], (store(apply_filter("left_anti", r), "others") for r in ranges)
    )


def narrowed(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Prefilter ``rows`` with a broadcast semi-join if the keys fit, else with ``bloom_prefilter``."""
    keys = others.select(key)
    if fits_broadcast(keys):
        return rows.join(broadcast(keys), key, "left_semi")
    return bloom_prefilter(rows, keys, key)


def build_key_range_predicate(keys_df: DataFrame, key: str) -> tuple[str, int]:
    """Return a predicate of a few ranges covering every integer key in ``keys_df``, and the key count.

    When files are sorted by key, predicate pushdown skips all row groups outside those ranges.
    """
    keys = keys_df.select(key).dropna()
    key_count, min_key, max_key = keys.agg(count(key), F.min(key), F.max(key)).first()
    if not key_count:
        return "false", 0
    buckets = keys.groupBy(expr(f"{key} DIV {(max_key - min_key) // _KEY_RANGES + 1}"))
    ranges = buckets.agg(F.min(key), F.max(key)).collect()
    return (
        " OR ".join(f"{key} BETWEEN {start}L AND {end}L" for _, start, end in ranges),
        key_count,
    )


def anti_join(rows: DataFrame, others: DataFrame, *keys: str) -> DataFrame:
    """Return the ``rows`` whose keys are not in ``others``, broadcasting those keys if they fit."""
    return rows.join(broadcast_if_small(others.select(*keys)), list(keys), "left_anti")


def look_up(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup table with few rows per key.

    Broadcasts ``lookup_df`` if it fits, and falls back to ``salted_join`` otherwise.
    """
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, id_col, how)


def look_up_wide_rows(
    rows: DataFrame, lookup_df: DataFrame, key: str, id_col: str
) -> DataFrame:
    """Inner-join ``rows`` to a lookup table with one wide row per key, such as a term's weights.

    Salting would replicate each hot key's row ``SALTS`` times. Instead, as many of the hottest keys
    as fit are broadcast, so their ``rows`` need no shuffle. Only the remaining rows are shuffled,
    into partitions of bounded size. Reads both inputs several times.
    """
    # Wide rows compress too well for file sizes to be reliable; the merge hints prevent auto-broadcast.
    lookup_bytes = _measure_size_bytes(lookup_df)
    if lookup_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), key)
    key_tiers = rows.groupBy(key).agg(*named_columns(_tier="int(log2(count(*)))"))
    left, right = (
        repartition_if_needed(df, lookup_bytes / JOINED_BYTES, key)
        for df in (lookup_df, key_tiers)
    )
    tiered_lookup = store(left.hint("merge").join(right, key), "wanted")
    size_aggs = named_columns(
        total=f"sum({_row_size_expr(lookup_df)})",
        widest=f"max({_row_size_expr(lookup_df)})",
    )
    tiers = sorted(
        tiered_lookup.groupBy(*named_columns(tier="_tier")).agg(*size_aggs).collect(),
        reverse=True,
    )
    num_hot_tiers = sum(
        total <= BROADCAST_BYTES for total in accumulate(row.total for row in tiers)
    )
    is_hot = col("_tier").isin([row.tier for row in tiers[:num_hot_tiers]])
    hot_lookup = tiered_lookup.filter(is_hot).drop("_tier")
    cold_lookup = tiered_lookup.filter(~is_hot).drop("_tier")
    hot_joined = rows.join(broadcast(hot_lookup), key)
    if num_hot_tiers == len(tiers):
        return hot_joined
    cold_rows = store(
        rows.join(broadcast(hot_lookup.select(key)), key, "left_anti"), "others"
    )
    num_partitions = (
        cold_rows.count()
        * max(row.widest for row in tiers[num_hot_tiers:])
        / JOINED_BYTES
    )
    cold_joined = salted_join(
        cold_rows, cold_lookup.hint("merge"), [key], id_col, portions=num_partitions
    )
    return hot_joined.unionByName(cold_joined)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    how: str = "inner",
    portions: float = 0,
) -> DataFrame:
    """Join on ``keys`` plus a salt derived from each row's ``id_col``.

    Lookup rows are replicated only for the salts that occur, at the cost of reading ``rows`` twice.
    If given, ``portions`` is the partition count passed to ``repartition_if_needed`` for both sides.
    """
    salted = rows.withColumn("_salt", expr(salt_expr(id_col)))
    replicated = salted.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    salted, replicated = (
        repartition_if_needed(df, portions, *keys, "_salt")
        for df in (salted, replicated)
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def hash_sample(
    rows: DataFrame, id_col: str, size: int, total: int, seed: int = 0
) -> DataFrame:
    """Deterministically sample about ``size`` of the ``total`` rows, without a shuffle."""
    return rows.filter(
        f"pmod(xxhash64({seed:d}, {id_col}), {max(total, 1)}) < {size:d}"
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it reads only a few small files."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = _get_plan_size_bytes(df) < cores * _SPLIT_BYTES
    return (
        df.repartition(cores) if is_small and 0 < len(df.inputFiles()) < cores else df
    )


def repartition_if_needed(rows: DataFrame, portions: float, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``portions`` partitions, unless a default shuffle has enough.

    Use this before a step that multiplies rows, such as exploding posts into tokens. Spark sizes
    tasks by their input bytes, which are a poor predictor of the memory they will then need.
    """
    return (
        rows.repartition(math.ceil(portions), *keys)
        if needs_repartition(rows, portions)
        else rows
    )


def needs_repartition(rows: DataFrame, portions: float) -> bool:
    """Return whether a default shuffle of ``rows`` may produce fewer than ``portions`` partitions."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return portions > min(spark.sparkContext.defaultParallelism, shuffle_partitions)


def salt_expr(*id_cols: str) -> str:
    """Return a SQL expression for a salt below ``SALTS``, deterministic so task retries are safe."""
    return f"pmod(xxhash64({', '.join(id_cols)}), {SALTS})"


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: str, limit: int, place: str
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based rank in the column ``place``.

    Spark applies small window group limits before the shuffle, so a hot group is never sent whole
    to one task. For larger limits, a first pass over salted groups has the same effect.
    """

    def limit_groups(candidates: DataFrame, *group_cols: str) -> DataFrame:
        row_number = expr(
            f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order})"
        )
        return candidates.withColumn(place, row_number).filter(f"{place} <= {limit}")

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = limit_groups(rows, *keys, salt_expr(*rows.columns))
    return limit_groups(rows, *keys)


def first_per_group(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the first row of each group according to ``order``."""
    return top_per_group(rows, keys, order, 1, "_place").drop("_place")


def with_group_size(rows: DataFrame, key: str, id_col: str, size: str) -> DataFrame:
    """Add the row count of each ``key`` group as the column ``size``. Reads ``rows`` twice."""
    salted = rows.withColumn("_salt", expr(salt_expr(id_col)))
    bucket_counts = salted.groupBy(key, "_salt").count()
    group_sizes = bucket_counts.selectExpr(
        key, "_salt", f"sum(count) OVER (PARTITION BY {key}) AS {size}"
    )
    return salted.join(group_sizes, [key, "_salt"]).drop("_salt")


def with_shuffled_position(
    rows: DataFrame, key: str, id_col: str, seed: int
) -> DataFrame:
    """Add a 0-based ``position`` within each group, in a seeded pseudo-random order.

    Rows are numbered within salt buckets and offset by the sizes of the group's preceding buckets,
    so no group is sorted in a single task. Reads ``rows`` twice.
    """
    salted = rows.withColumn("_salt", expr(salt_expr(str(seed), id_col)))
    bucket_counts = salted.groupBy(key, "_salt").count()
    offsets = bucket_counts.selectExpr(
        key,
        "_salt",
        f"sum(count) OVER (PARTITION BY {key} ORDER BY _salt) - count AS _offset",
    )
    window = f"PARTITION BY {key}, _salt ORDER BY xxhash64({seed}, {id_col}), {id_col}"
    return salted.join(offsets, [key, "_salt"]).selectExpr(
        *rows.columns, f"_offset + row_number() OVER ({window}) - 1 AS position"
    )


def with_sorted_position(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Add a 0-based ``position`` within each group, sorted by the ``order`` columns.

    Rows are range-partitioned, so a large group is numbered across many tasks.
    """
    partitioned = materialize(
        rows.repartitionByRange(key, *order).withColumn("_range", spark_partition_id())
    )
    offsets = (
        partitioned.groupBy(key, "_range")
        .count()
        .selectExpr(
            key,
            "_range",
            f"sum(count) OVER (PARTITION BY {key} ORDER BY _range) - count AS _offset",
        )
    )
    window = f"PARTITION BY {key}, _range ORDER BY {', '.join(order)}"
    return partitioned.join(offsets, [key, "_range"]).selectExpr(
        *rows.columns, f"_offset + row_number() OVER ({window}) - 1 AS position"
    )


def _join_bloom_filter(
    rows: DataFrame, others: DataFrame, key: str, capacity: int, how: str
) -> DataFrame:
    """Join ``rows`` to a broadcast split-block Bloom filter built from the keys of ``others``.

    The filter is a table with one row per block. Each key sets one bit in every word of its block.
    """
    block_expr = f"pmod(xxhash64(bigint({key})), {capacity // _BLOCK_KEYS + 1})"
    bit_masks = {
        f"_word{n}": f"shiftleft(1L, hash(bigint({key}), {n}))"
        for n in range(_BLOCK_WORDS)
    }
    word_aggs = named_columns(
        **{word: f"bit_or({mask})" for word, mask in bit_masks.items()}
    )
    blocks = others.groupBy(*named_columns(_block=block_expr)).agg(*word_aggs)
    all_bits_set = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in bit_masks.items()
    )
    return rows.join(
        broadcast(blocks), expr(f"{block_expr} = _block AND {all_bits_set}"), how
    )


def _measure_size_bytes(df: DataFrame) -> int:
    ((size_bytes,),) = df.selectExpr(
        f"coalesce(sum({_row_size_expr(df)}), 0)"
    ).collect()
    return size_bytes


def _row_size_expr(df: DataFrame) -> str:
    size_exprs = [str(_CELL_BYTES * len(df.columns))]
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0L)")
        elif data_type.startswith(("array", "map", "struct")):
            size_exprs.append(f"coalesce(octet_length(to_json(`{name}`)), 0L) * 4")
    return " + ".join(size_exprs)


def _get_plan_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
