"""Tests for phrase and proximity search against a brute-force scan."""

import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from quillprint.llm import postings, queries
from quillprint.llm.decontamination import decontaminate, find_contamination, overlap
from quillprint.llm.postings import PositionalIndex
from quillprint.session import store
from tests.builders import collect_sorted_rows, setting, table
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_numbered_documents,
    prose,
    sample,
    sha256,
    with_conflicting_columns,
)
from tests.metrics import count_scanned_rows, max_shuffled_rows_by_column

OVERLAP_COLUMNS = ("document.doc_id", "n_words", "n_hit", "items")


def benchmark(rows):
    return table(rows, "item_id bigint, text string")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def match_length(phrase, tokens):
    """Return the length of the shortest token prefix with ``phrase`` as a subsequence, or 0."""
    n_matched = 0
    for length, token in enumerate(tokens, start=1):
        n_matched += token == phrase[n_matched]
        if n_matched == len(phrase):
            return length
    return 0


def brute_force_overlap(docs, items, window, slack=0):
    phrases_by_first_token = defaultdict(list)
    for item_id, text in items:
        tokens = terms(text)
        for start in range(max(len(tokens) - window + 1, bool(tokens))):
            phrases_by_first_token[tokens[start]].append(
                (str(item_id), tokens[start : start + window])
            )
    for doc_id, text in docs:
        tokens = terms(text)
        hit_positions = set()
        matched_items = set()
        for start, token in enumerate(tokens):
            for item_id, phrase in phrases_by_first_token.get(token, ()):
                if length := match_length(
                    phrase, tokens[start : start + len(phrase) + slack]
                ):
                    hit_positions.update(range(start, start + length))
                    matched_items.add(item_id)
        yield doc_id, len(tokens), len(hit_positions), sorted(matched_items)


def test_report_matches_brute_force(spark, corpus):
    docs = [(doc["doc_id"], doc["text"]) for doc in sample(corpus)]
    items = [(item["item_id"], item["text"]) for item in sample(corpus, "benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(matched_items),
            sha256(",".join(matched_items)),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, matched_items in brute_force_overlap(
            docs, items, 10
        )
    ]
    assert any(row[-1] for row in expected)
    assert collect_sorted_rows(queries.benchmark_overlap(spark, corpus)) == expected


@pytest.mark.parametrize("slack", [0, 2])
def test_persisted_index_with_small_vocabulary_and_many_segments(
    spark, tmp_path, monkeypatch, slack
):
    rng = random.Random(slack)

    def make_random_texts(count, word_limit):
        return [
            " ".join(rng.choices("aaAbcdé", k=rng.randrange(word_limit)))
            for _ in range(count)
        ]

    docs = make_random_texts(150, 30)
    items = make_random_texts(25, 9)
    PositionalIndex.build(
        make_numbered_documents(*docs), f"{tmp_path}/index", segment_bytes=300
    )
    monkeypatch.setattr(postings, "QUERY_BLOCK_BYTES", 200)
    monkeypatch.setattr(postings._PostingLists, "_CANDIDATES_AT_ONCE", 50)
    index = PositionalIndex.load(spark, f"{tmp_path}/index")
    overlap_df = overlap(index, benchmark(enumerate(items)), 4, slack)
    expected = brute_force_overlap(enumerate(docs), enumerate(items), 4, slack)
    assert collect_sorted_rows(overlap_df, *OVERLAP_COLUMNS) == list(expected)


def test_finds_all_matches_when_segments_span_partitions(spark, tmp_path):
    docs = [prose(n, 40, "ab") for n in range(60)]
    items = [prose(n, 6, "ab") for n in range(60)]
    index = PositionalIndex.build(
        make_numbered_documents(*docs), f"{tmp_path}/index", segment_bytes=1000
    )
    expected = list(brute_force_overlap(enumerate(docs), enumerate(items), 3))
    range_partitioned_df = index.postings.repartitionByRange(5, "segment", "term")
    for postings_df in (
        range_partitioned_df.sortWithinPartitions("segment"),
        index.postings.repartition(3),
    ):
        overlap_df = overlap(
            PositionalIndex(postings_df), benchmark(enumerate(items)), 3
        )
        assert collect_sorted_rows(overlap_df, *OVERLAP_COLUMNS) == expected


def test_finds_all_matches_when_segments_span_file_splits(spark, tmp_path):
    docs = [prose(n, 40, "ab") for n in range(60)]
    items = [prose(n, 6, "ab") for n in range(60)]
    source_index = PositionalIndex.build(
        make_numbered_documents(*docs), f"{tmp_path}/index", segment_bytes=1000
    )
    pq.write_table(
        source_index.postings.toArrow(), tmp_path / "small-groups", row_group_size=150
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "3000"):
        index = PositionalIndex.load(spark, f"{tmp_path}/small-groups")
        actual = collect_sorted_rows(
            overlap(index, benchmark(enumerate(items)), 3), *OVERLAP_COLUMNS
        )
    assert actual == list(brute_force_overlap(enumerate(docs), enumerate(items), 3))


def test_large_benchmark_scans_postings_once_and_shuffles_only_matching_terms(
    spark, tmp_path, monkeypatch
):
    def record_and_store(df, name):
        stored_dfs[name] = df
        return store(df, name)

    stored_dfs = {}
    docs = [prose(n, 200) for n in range(50)]
    index = PositionalIndex.build(
        make_numbered_documents(*docs), f"{tmp_path}/index", segment_bytes=2000
    )
    monkeypatch.setattr(postings, "QUERY_BLOCK_BYTES", 100)
    monkeypatch.setattr(postings, "store", record_and_store)
    monkeypatch.setattr(postings, "Shared", None)
    matches_df = index.search(benchmark((n, prose(n, 12)) for n in range(12)), 10)
    assert collect_sorted_rows(matches_df, "document.doc_id", "start", "end") == [
        (n, 0, 12) for n in range(12)
    ]
    assert count_scanned_rows(stored_dfs["found"]) < 1.1 * index.postings.count()
    assert (
        max_shuffled_rows_by_column(stored_dfs["found"])["positions"]
        < 0.05 * index.postings.count()
    )


def test_passages_use_word_offsets(spark):
    docs = make_numbered_documents("So: ONE two, three! one x two three")
    items = [(7, "one two three")]
    exact, proximity = (
        find_contamination(docs, benchmark(items), slack=n).first() for n in (0, 1)
    )
    assert (exact.passages, proximity.passages) == (
        [(1, 4, "7")],
        [(1, 4, "7"), (4, 8, "7")],
    )


def test_edge_case_rows(spark, either_plan):
    items = benchmark(
        [(9, "leak")] * 2 + [(10, "a leak"), (None, "odd"), (1, None), (2, "!")]
    )
    rows = [
        (None, "a leak"),
        (None, "fine"),
        (1, None),
        (2, ""),
        (3, "odd"),
        (3, "odd"),
        (3, "ok"),
    ]
    docs = with_conflicting_columns(
        documents([*rows, (4, f"{prose(0, 300_000, 'xyz')} leak")])
    )
    assert collect_sorted_rows(
        find_contamination(docs, with_conflicting_columns(items)), *OVERLAP_COLUMNS
    ) == [
        (None, 1, 0, []),
        (None, 2, 2, ["10", "9"]),
        (1, 0, 0, []),
        (2, 0, 0, []),
        (3, 1, 0, []),
        (3, 1, 1, []),
        (3, 1, 1, []),
        (4, 300_001, 1, ["9"]),
    ]
    clean_df = docs.filter("coalesce(text, '') IN ('fine', '', 'ok')")
    assert collect_sorted_rows(decontaminate(docs, items)) == collect_sorted_rows(
        clean_df
    )


def test_empty_tables(spark):
    assert find_contamination(documents([]), benchmark([(1, "a")])).isEmpty()
    assert collect_sorted_rows(
        find_contamination(make_numbered_documents("a"), benchmark([])),
        *OVERLAP_COLUMNS,
    ) == [(0, 1, 0, [])]
