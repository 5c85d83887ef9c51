"""Test that sort sizes stay bounded when loading and reading large keyed tables."""

import pyarrow.parquet as pq

from quillprint.operators import records
from quillprint.plans.ingestion import overwrite_with_latest
from quillprint.sources.tables import KeyedTable
from tests.builders import collect_sorted_rows
from tests.metrics import max_shuffled_rows_by_column


def test_bulk_load_writes_sorted_range_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(records, "FETCHES_PER_TASK", 200)
    keyed_table = KeyedTable(spark, str(tmp_path), ["post_id"])
    overwrite_with_latest(
        keyed_table,
        spark.range(3000).selectExpr("id % 1000 AS post_id", "id AS fetched_at"),
    )
    ids_per_file = sorted(
        pq.read_table(f)["post_id"].to_pylist() for f in tmp_path.rglob("*.parquet")
    )
    assert (
        sum(ids_per_file, []) == list(range(1000))
        and 3 * max(map(len, ids_per_file)) <= 2 * 200
    )
    assert collect_sorted_rows(keyed_table.read(), "post_id", "fetched_at") == [
        (n, n + 2000) for n in range(1000)
    ]


def test_changes_above_broadcast_threshold_do_not_shuffle_unchanged_rows(
    spark, tmp_path, nothing_is_small
):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    keyed_table.replace(spark.range(5000).selectExpr("'old' AS text", "id"))
    changes = spark.range(4900, 5100).selectExpr(
        "'new' AS text", "id", "id % 2 = 1 AS is_deleted"
    )
    keyed_table.upsert(changes)
    assert max_shuffled_rows_by_column(keyed_table.read())["text"] <= 200
    expected = [
        *((n, "old") for n in range(4900)),
        *((n, "new") for n in range(4900, 5100, 2)),
    ]
    assert collect_sorted_rows(keyed_table.read(), "id", "text") == expected
