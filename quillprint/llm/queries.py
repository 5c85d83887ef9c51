"""Predefined reports: each applies one operator, with production settings, to a whole table.

Every report takes a Spark session and a directory of Parquet tables named ``<table>.parquet``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from quillprint.llm import (
    chat,
    decontamination,
    infilling,
    language,
    mixing,
    pages,
    periodicity,
    pieces,
    privacy,
    quality,
    simhash,
    toxicity,
)
from quillprint.llm.documents import TEXT
from quillprint.llm.lines import LineIndex
from quillprint.llm.sharding import ShardLayout
from quillprint.operators.skew import (
    broadcast_if_small,
    fits_broadcast,
    bloom_prefilter,
    repartition_small_input,
)
from quillprint.session import create_scratch_dir

IS_HELD_OUT = "coalesce(crc32(CAST(doc_id AS string)) % 5 = 0, false)"
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
NUM_SHARDS = 16
SHARD_COLUMNS = (
    "size",
    "text_crc32",
    "law",
    "shard",
    "slot",
    "grown_shard",
    "virtual_slot",
)
SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = mixing.MixConfig(volume=1.5, max_epochs=2)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it across all cores if it has few files."""
    return repartition_small_input(spark.read.parquet(f"{folder}/{table_name}.parquet"))


def read_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Read only document ids and texts, for operators that would pass other columns through."""
    return read_table(spark, folder, "documents").select("doc_id", "text")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's identifier counts and its redacted spans as ``kind:start:end``."""

    def filter_spans(kind: str) -> str:
        return f"filter(spans, span -> span.kind = '{kind}')"

    def format_spans(*kinds: str) -> str:
        spans = f"concat({', '.join(map(filter_spans, kinds))})"
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    kinds = privacy.IDENTIFIER_KINDS
    return privacy.sanitize(read_texts(spark, folder)).selectExpr(
        "doc_id",
        *(f"CAST(size({filter_spans(kind)}) AS long) AS n_{kind}" for kind in kinds),
        f"sha2({format_spans(*kinds)}, 256) AS base_sha256",
        f"{format_spans(*kinds, 'term')} AS spans",
        "sha2(sanitized, 256) AS sanitized_sha256",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding 20% of the documents out of training."""
    docs = read_table(spark, folder, "documents")
    model = language.fit_languages(docs.filter(f"NOT {IS_HELD_OUT}"))
    return language.identify_languages(docs, model).selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title and rendered visible text of each web page."""
    rendered = pages.render_pages(read_table(spark, folder, "pages"))
    return rendered.select("page_id", "url", "title", "text")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove long lines shared by five or more documents; report line counts and a text hash."""
    docs = read_texts(spark, folder)
    return (
        LineIndex.empty(spark)
        .insert(docs)
        .deduplicate(docs)
        .selectExpr(
            "doc_id",
            "n_lines",
            "CAST(size(dropped) AS long) AS n_dropped",
            "sha2(text, 256) AS kept_sha256",
        )
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Repair and render each conversation, and report the edits applied."""
    return chat.format_chats(read_table(spark, folder, "conversations")).drop(
        "messages"
    )


def with_shard_columns(docs: DataFrame, scatter_copies: bool = False) -> DataFrame:
    """Add the ``SHARD_COLUMNS``: each row's ``shard``, its ``slot`` in it and its text checksum.

    ``law`` names the quantity that the shards are balanced by. ``grown_shard`` is null because a
    row's assignment after adding shards is only determined by the next rebalance.
    """
    spark = docs.sparkSession
    layout = ShardLayout(spark, create_scratch_dir(spark, "slot-map"))
    with_metadata = docs.drop(*SHARD_COLUMNS).selectExpr(
        "*",
        f"crc32({TEXT}) AS text_crc32",
        "'bytes' AS law",
        "CAST(NULL AS int) AS grown_shard",
    )
    assign = layout.assign_copies if scatter_copies else layout.assign
    return assign(with_metadata, NUM_SHARDS, position="slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a slot in one of 16 shards of roughly equal size in bytes."""
    sharded = with_shard_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    return sharded.select("doc_id", *SHARD_COLUMNS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's basic metrics, whether it fails a base rule, and if it is kept."""
    screened = quality.screen(read_texts(spark, folder), report=QUALITY_METRICS)
    base_failed = " OR ".join(
        rule.condition(QUALITY_METRICS) for rule in quality.BASE_RULES
    )
    return screened.selectExpr(
        "doc_id", *QUALITY_METRICS, f"{base_failed} AS base_failed", "kept"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are part of a 10-gram from a benchmark item."""
    contamination = decontamination.find_contamination(
        read_table(spark, folder, "documents"),
        spark.read.parquet(f"{folder}/benchmark.parquet"),
    )
    return contamination.selectExpr(
        "document.doc_id",
        "n_words",
        "n_hit",
        "CAST(size(items) AS long) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    return simhash.find_near_duplicates(
        read_table(spark, folder, "documents")
    ).selectExpr(
        "document.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "leader.doc_id AS component_id",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's words used in a weighted mix, and where, as ``shard:position``."""
    mix = mixing.plan_mix(
        read_table(spark, folder, "documents"),
        mixing.round_robin_weights(*SOURCE_WEIGHTS),
        replace(MIX_CONFIG, exact=True),
    )
    placements = (
        "array_join(transform(places, p -> concat_ws(':', p.shard, p.position)), ',')"
    )
    return mix.usage().withColumn("places", expr(placements))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Build fill-in-the-middle examples split at line boundaries, then restore the documents."""
    config = infilling.InfillingConfig()
    examples = infilling.apply_infilling(read_texts(spark, folder), config)
    return infilling.restore_documents(examples, config).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        pieces.sha256("pieces", TEXT, config.sentinels).alias("output_sha256"),
        pieces.sha256("restoring_pieces", "output").alias("restored_sha256"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding the labels of 20% of them out of training."""
    docs = read_texts(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    labels = labels.filter(f"NOT {IS_HELD_OUT}")
    candidate_docs = (
        docs if fits_broadcast(labels) else bloom_prefilter(docs, labels, "doc_id")
    )
    training_docs = candidate_docs.join(broadcast_if_small(labels), "doc_id")
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(training_docs)
    ).selectExpr("doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted")


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Report each document's run count, longest run, and hashes of its runs and collapsed text."""
    longest_run = """array_min(transform(runs, run ->
        named_struct('rank', array(-run.length, run.start, run.period), 'run', run))).run"""
    run_lines = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return (
        periodicity.collapse_runs(docs)
        .withColumn("longest", expr(longest_run))
        .selectExpr(
            "doc_id",
            "CAST(size(runs) AS long) AS n_runs",
            "longest.*",
            "1000 * longest.length DIV longest.period AS exponent_milli",
            f"sha2(array_join({run_lines}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )
