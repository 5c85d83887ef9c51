"""Test SimHash fingerprints and near-duplicate clusters against an all-pairs comparison."""

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from quillprint.llm import popcount_grid, queries
from quillprint.llm.components import connected_components
from quillprint.llm.simhash import (
    drop_near_duplicates,
    fingerprints,
    find_near_duplicates,
)
from tests.builders import collect_sorted_rows, table
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_numbered_documents,
    prose,
    sample,
    with_conflicting_columns,
    words,
)


def simhash(text):
    tokens = words(ascii_lower(text))
    shingles = [
        " ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def groups(values, radius):
    clusters = []
    for value in set(values):
        nearby = [
            c
            for c in clusters
            if any((value ^ other).bit_count() <= radius for other in c)
        ]
        clusters = [cluster for cluster in clusters if cluster not in nearby] + [
            {value}.union(*nearby)
        ]
    return sorted(map(sorted, clusters))


def members(components_df):
    nodes_by_component = defaultdict(list)
    for node, component in components_df.collect():
        nodes_by_component[component].append(node % 2**64)
    return sorted(map(sorted, nodes_by_component.values()))


def test_report_matches_brute_force(spark, corpus):
    hash_by_id = {doc["doc_id"]: simhash(doc["text"]) for doc in sample(corpus)}
    min_id_by_hash = {
        value: doc_id for doc_id, value in sorted(hash_by_id.items(), reverse=True)
    }
    leader_by_hash = {
        v: min(map(min_id_by_hash.get, group))
        for group in groups(min_id_by_hash, 4)
        for v in group
    }
    assert len(set(leader_by_hash.values())) < len(min_id_by_hash)
    assert collect_sorted_rows(queries.near_duplicates(spark, corpus)) == [
        (doc_id, f"{value:016x}", leader_by_hash[value])
        for doc_id, value in sorted(hash_by_id.items())
    ]


def test_fingerprints_match_reference_on_edge_cases_and_very_long_texts(spark):
    texts = [
        None,
        " \n",
        "One",
        "É b\tc",
        "a b c d",
        "a  b\vc d e\xa0f",
        prose(0, 300_000),
        "",
    ]
    actual = collect_sorted_rows(
        fingerprints(make_numbered_documents(*texts).coalesce(1)),
        "document.doc_id",
        "fingerprint",
    )
    assert [value % 2**64 for _, value in actual] == list(map(simhash, texts))


@pytest.mark.parametrize(("radius", "block_size"), [(4, 512), (4, 8), (1, 4)])
def test_hamming_components_are_exact_for_chains_and_dense_clusters(
    spark, monkeypatch, radius, block_size
):
    rng, values = random.Random(radius), set()

    def flip_random_bits(value, bits, count):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    for _ in range(10):
        value, variable_bits = rng.getrandbits(64), rng.sample(range(64), 24)
        values |= {
            flip_random_bits(value, variable_bits, rng.randrange(7)) for _ in range(50)
        }
        for _ in range(25):
            values.add(
                value := flip_random_bits(
                    value, range(64), radius + (rng.random() < 0.2)
                )
            )
    # These values have equal popcounts in every segment, so they fall into the same grid cells.
    values |= {
        0x5555555555555555 ^ 3 * flip_random_bits(0, range(0, 24, 2), 6)
        for _ in range(40)
    }
    monkeypatch.setattr(popcount_grid, "BLOCK_SIZE", block_size)
    nodes_df = table(
        [(value - (value >> 63 << 64),) for value in values], "node bigint"
    )
    expected = [group for group in groups(values, radius) if len(group) > 1]
    assert members(popcount_grid.find_hamming_components(nodes_df, radius)) == expected


@pytest.mark.parametrize("points", [10**3, 10**8, 10**11])
def test_any_four_bit_difference_is_ignored_by_some_grid_mask(points):
    masks = popcount_grid._build_grid_masks(points, 4)
    rng = random.Random(0)
    for _ in range(300):
        difference = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & difference for mask in masks)


def test_connected_components_of_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1000, 1300)]
        + [(5, 4)]
    )
    components_df = connected_components(table(edges, "a bigint, b bigint"))
    assert members(components_df) == [list(range(301)), list(range(1000, 1300))]


def test_handles_null_empty_and_duplicate_rows(spark, either_plan):
    rows = [
        (2, None),
        (1, ""),
        (None, "copy"),
        (9, "COPY"),
        (None, "alone"),
        (3, "x"),
        (3, "x"),
    ]
    docs = with_conflicting_columns(documents([*rows, (3, "y")]))
    assert collect_sorted_rows(
        find_near_duplicates(docs), "document.doc_id", "leader.doc_id"
    ) == [
        (None, None),
        (None, 9),
        (1, 1),
        (2, 1),
        *[(3, 3)] * 3,
        (9, 9),
    ]
    expected_df = docs.filter("text IN ('', 'COPY', 'alone', 'x', 'y')").distinct()
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        expected_df
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents([])).isEmpty()
