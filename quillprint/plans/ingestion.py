"""Ingest deliveries into keyed tables that hold the latest fetch of each post or account."""

from pyspark.sql import DataFrame

from quillprint.operators.records import estimate_fetch_partitions, get_latest_fetches
from quillprint.plans.corpus import Corpus
from quillprint.session import materialize
from quillprint.sources.deliveries import (
    LINE_KEY,
    Delivery,
    parse_post_lines,
    parse_profile_lines,
    read_lines,
)
from quillprint.sources.outputs import read_tables, write_tables
from quillprint.sources.tables import KeyedTable


def store_delivery(delivery: Delivery, path: str) -> Delivery:
    """Write a delivery's flattened records and rejected lines together, and return the stored copy."""
    write_tables(path, records=delivery.records, rejected=delivery.rejected)
    return Delivery(**read_tables(delivery.records.sparkSession, path))


def overwrite_with_latest(table: KeyedTable, fetches: DataFrame) -> None:
    """Overwrite ``table`` with the latest of the flattened ``fetches`` per key, sorted by key.

    Large inputs are range-partitioned by key first, so one bounded sort handles both
    deduplication and ordering.
    """
    (key,) = table.keys
    if num_partitions := estimate_fetch_partitions(fetches, key, fetches.count()):
        partitioned = fetches.repartitionByRange(num_partitions, key)
        table.replace(
            _deduplicate_fetches(table, partitioned).sortWithinPartitions(key)
        )
    else:
        table.replace(_deduplicate_fetches(table, fetches), in_key_order=True)


def filter_newer_fetches(table: KeyedTable, fetches: DataFrame) -> DataFrame:
    """Return the latest fetch per key if it is missing from ``table`` or newer than the stored row.

    The ``former`` struct holds the author and version of the replaced row, or null for a new key.
    """
    (key,) = table.keys
    incoming = materialize(_deduplicate_fetches(table, fetches))
    stored = table.look_up(incoming).selectExpr(
        key, "struct(user_id, struct(fetched_at, line_id) AS version) AS former"
    )
    is_newer = "former IS NULL OR struct(fetched_at, line_id) > former.version"
    return materialize(incoming.join(stored, key, "left").filter(is_newer))


def merge_delivery(
    table: KeyedTable, delivery: Delivery, quarantine: KeyedTable
) -> DataFrame:
    """Upsert a delivery and return the changed rows with their ``outcome``.

    Only changed rows are written. The merge is idempotent, and deliveries may be split into
    batches and applied in any order. ``quarantine`` is keyed by ``LINE_KEY``, so rejected lines
    are deduplicated too.
    """
    quarantine.upsert(delivery.rejected)
    if not table.exists():
        overwrite_with_latest(table, delivery.records)
        return table.read().selectExpr("*", "'inserted' AS outcome")
    changes = filter_newer_fetches(table, delivery.records)
    table.upsert(changes.drop("former"))
    outcome_expr = "if(former IS NULL, 'inserted', 'updated') AS outcome"
    return changes.selectExpr("* EXCEPT (former)", outcome_expr)


def merge_deliveries(
    base_corpus: Corpus, post_lines_path: str, profile_lines_path: str, tables_dir: str
) -> Corpus:
    """Merge post and profile deliveries into the tables in ``tables_dir`` and return the updated corpus.

    Missing tables are initialized from ``base_corpus``, which also provides the annotator and
    timeline. Rejected lines are quarantined in the same directory, in ``unusable-posts`` and
    ``unusable-profiles``.
    """
    spark = base_corpus.spark

    def merge_into_table(
        name: str, key: str, initial_fetches: DataFrame, delivery: Delivery
    ) -> DataFrame:
        table = KeyedTable(spark, f"{tables_dir}/{name}", [key])
        if not table.exists():
            overwrite_with_latest(table, initial_fetches)
        merge_delivery(
            table,
            delivery,
            KeyedTable(spark, f"{tables_dir}/unusable-{name}", LINE_KEY),
        )
        return table.read()

    posts = parse_post_lines(read_lines(spark, post_lines_path))
    profiles = parse_profile_lines(read_lines(spark, profile_lines_path))
    return base_corpus.with_fetches(
        merge_into_table("posts", "post_id", base_corpus.post_fetches, posts),
        merge_into_table("profiles", "user_id", base_corpus.profile_fetches, profiles),
    )


def _deduplicate_fetches(table: KeyedTable, fetches: DataFrame) -> DataFrame:
    latest = get_latest_fetches(fetches, *table.keys)
    if "line_id" in fetches.columns:
        return latest
    return latest.selectExpr("*", "CAST(NULL AS bigint) AS line_id")
