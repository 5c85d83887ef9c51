"""Test shard balance, contiguous positions and minimal data movement on rebalancing."""

import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
import xxhash

from quillprint import InputError
from quillprint.llm import queries, sharding
from quillprint.llm.sharding import ShardLayout, write_shards
from tests.builders import collect_sorted_rows, setting
from tests.llm.corpora import documents, sample, with_conflicting_columns
from tests.metrics import count_column_shuffles


@pytest.fixture
def layout(spark, tmp_path):
    return ShardLayout(spark, f"{tmp_path}/map")


@pytest.fixture
def docs(spark):
    """Return documents in which a third of the rows have the same text."""
    text_expr = "if(id % 3 = 0, 'copy', repeat('x', id % 500)) AS text"
    return spark.range(20_000).selectExpr("id AS doc_id", text_expr)


def assert_contiguous_positions(shard_positions):
    by_shard = defaultdict(list)
    for shard, position in sorted(shard_positions):
        by_shard[shard].append(position)
    assert all(
        positions == list(range(len(positions))) for positions in by_shard.values()
    )


def assert_balanced(assigned_df, num_shards):
    sizes = dict(assigned_df.groupBy("shard").sum("size").collect())
    assert sorted(sizes) == list(range(num_shards))
    assert max(sizes.values()) < 1.01 * min(sizes.values())


def test_report_assigns_all_documents_to_balanced_shards(spark, corpus):
    assigned_df = queries.document_shards(spark, corpus)
    texts = sorted((doc["doc_id"], doc["text"].encode()) for doc in sample(corpus))
    assert collect_sorted_rows(
        assigned_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert_contiguous_positions(collect_sorted_rows(assigned_df, "shard", "slot"))
    assert_balanced(assigned_df, 16)


def test_resharding_minimises_data_movement_and_retains_all_versions(layout, docs):
    initial, unchanged, grown, shrunk = (
        layout.rebalance(docs, num_shards) for num_shards in (8, 8, 9, 7)
    )
    assert [layout.read(version) for version in (1, 2, 3, None)] == [
        initial,
        unchanged,
        grown,
        shrunk,
    ]
    assert unchanged.owners == initial.owners
    for new, old, min_moved_fraction in (
        (grown, unchanged, 1 / 9),
        (shrunk, grown, 2 / 9),
    ):
        assert_balanced(new.locate(docs), new.shards)
        ((moved_bytes,),) = new.moved_since(old, docs).groupBy().sum("size").collect()
        assert moved_bytes < 1.2 * min_moved_fraction * sum(new.sizes)


def test_shards_round_trip_and_are_independent_of_input_partitioning(
    spark, layout, docs, tmp_path
):
    output_dir = f"{tmp_path}/shards"
    write_shards(layout.assign(docs, 4), output_dir)
    reassigned_df = ShardLayout(spark, f"{tmp_path}/other").assign(
        docs.repartition(3), 4
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_dir), *reassigned_df.columns
    ) == collect_sorted_rows(reassigned_df)


def test_splitting_large_slots_across_tasks_preserves_positions(
    spark, docs, tmp_path, monkeypatch, either_plan
):
    layout = ShardLayout(spark, f"{tmp_path}/map", slots=2)
    docs = with_conflicting_columns(docs)
    expected = collect_sorted_rows(layout.assign(docs, 1))
    monkeypatch.setattr(sharding, "RANGE_BYTES", 10_000)
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        actual = collect_sorted_rows(
            layout.assign(docs, 1).selectExpr("*", "spark_partition_id()")
        )
    assert [row[:-1] for row in actual] == expected
    assert max(Counter(row[-1] for row in actual).values()) < len(actual) / 3


@pytest.mark.parametrize(
    ("key", "text"), [("7", "text"), ("7", "string(doc_id)"), ("NULL", "''")]
)
def test_hot_key_is_spread_across_shards(layout, docs, key, text):
    skewed_df = docs.selectExpr(
        f"if(doc_id % 3 = 0, {key}, doc_id) AS doc_id",
        f"if(doc_id % 3 = 0, {text}, 'ab') AS text",
    )
    assigned_df = layout.assign(with_conflicting_columns(skewed_df), 8)
    rows = collect_sorted_rows(assigned_df, "doc_id", "text", "shard", "position")
    assert [row[:2] for row in rows] == collect_sorted_rows(skewed_df)
    assert_contiguous_positions(row[2:] for row in rows)
    assert_balanced(assigned_df, 8)
    slot_map = layout.read()
    assert len(slot_map.crowds) == 1 and max(slot_map.rows) < 25
    repartitioned_rows = collect_sorted_rows(
        slot_map.locate(skewed_df.repartition(3)), "doc_id", "text", "shard"
    )
    assert repartitioned_rows == [row[:3] for row in rows]


def test_rows_of_new_hot_key_are_reported_as_moved(layout, docs):
    skewed_df = docs.selectExpr(
        "if(doc_id % 3 = 0, 7, doc_id) AS doc_id", "string(doc_id) AS text"
    )
    old = layout.rebalance(docs, 4)
    new = layout.rebalance(skewed_df, 4)
    before, after = (
        dict(collect_sorted_rows(version.locate(skewed_df), "text", "shard"))
        for version in (old, new)
    )
    moved = collect_sorted_rows(
        new.moved_since(old, skewed_df), "text", "previous_shard", "shard"
    )
    assert moved == [
        (text, before[text], after[text])
        for text in before
        if before[text] != after[text]
    ]


def test_assign_handles_edge_cases(layout):
    rows = [(None, "é"), (1, None), (2, ""), (3, "ab"), (3, "ab"), (4, "x" * 3_000_000)]
    assigned_df = layout.assign(with_conflicting_columns(documents(rows)), 3)
    sizes = [(None, 3), (1, 1), (2, 1), (3, 3), (3, 3), (4, 3_000_001)]
    assert collect_sorted_rows(assigned_df, "doc_id", "size", "slot") == [
        (*row, "own slot") for row in sizes
    ]
    assert_contiguous_positions(collect_sorted_rows(assigned_df, "shard", "position"))
    assert layout.assign(documents([]), 3).isEmpty()
    with pytest.raises(InputError, match="number of shards"):
        layout.assign(documents(rows), 0)


def test_slots_and_positions_match_reference_hashing(layout, docs):
    actual = collect_sorted_rows(
        layout.assign(docs, 4), "doc_id", "virtual_slot", "shard", "position"
    )
    shard_by_slot = layout.read().owners
    next_position = Counter()
    expected = []
    digests = (xxhash.xxh64_digest(n.to_bytes(8, "little"), 42) for n in range(20_000))
    hashes = [int.from_bytes(digest, signed=True) for digest in digests]
    for slot, _, doc_id in sorted(
        (h % sharding.SLOTS, h, n) for n, h in enumerate(hashes)
    ):
        expected.append(
            (doc_id, slot, shard_by_slot[slot], next_position[shard_by_slot[slot]])
        )
        next_position[shard_by_slot[slot]] += 1
    assert actual == sorted(expected)


def test_shard_files_are_ordered_by_position(spark, layout, docs, tmp_path):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        write_shards(layout.assign(docs, 2), f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    positions = [
        n for file in files for n in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 1 and positions == list(range(len(positions)))


def test_assign_copies_spreads_duplicates_and_shuffles_text_once(layout, docs):
    assigned_df = layout.assign_copies(docs.union(docs), 4)
    rows = collect_sorted_rows(assigned_df, "shard", "position", "doc_id", "size")
    assert sum(previous[2] == current[2] for previous, current in pairwise(rows)) <= 5
    sizes = collect_sorted_rows(layout.read().locate(docs), "doc_id", "size")
    assert sorted(row[2:] for row in rows) == sorted(sizes * 2)
    assert_contiguous_positions(row[:2] for row in rows)
    assert_balanced(assigned_df, 4)
    assert count_column_shuffles(assigned_df, "text") == 1


def test_assign_copies_handles_edge_cases_and_hot_key(layout, either_plan):
    rows = [(None, None), (None, None), (1, ""), (1, "other"), *[(7, "crowd")] * 3000]
    assigned_df = layout.assign_copies(with_conflicting_columns(documents(rows)), 4)
    assert collect_sorted_rows(assigned_df, "doc_id", "text") == rows
    assert_contiguous_positions(collect_sorted_rows(assigned_df, "shard", "position"))
    assert_balanced(assigned_df, 4)
