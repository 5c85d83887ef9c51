"""Tests for source mixing.

Target sizes are checked against iterative redistribution of capped shares, and quota splitting
against the hypergeometric distribution.
"""

from collections import Counter, defaultdict
from itertools import accumulate, cycle

import numpy as np
import pytest

from quillprint.llm import queries
from quillprint.llm.hypergeometric import split_quotas
from quillprint.llm.mixing import (
    MixConfig,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.builders import collect_sorted_rows, table
from tests.llm.corpora import documents, sample, with_conflicting_columns, words

QUOTAS_SCHEMA = "source_index int, blocks bigint"


def expected_target_sizes(sizes):
    weights = dict(zip(sorted(sizes), cycle((5, 2, 1))))
    capped_targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * scale > 2 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def test_report_meets_target_word_counts(spark, corpus):
    docs = {
        doc["doc_id"]: (doc["source"], len(words(doc["text"])))
        for doc in sample(corpus)
    }
    sizes, sampled_by_source = Counter(), Counter()
    for source, size in docs.values():
        sizes[source] += size
    expected = expected_target_sizes(sizes)
    rows = collect_sorted_rows(queries.source_mix(spark, corpus))
    assert [row[0] for row in rows] == sorted(docs)
    for doc_id, size, source_size, target, sampled_words, _ in rows:
        source = docs[doc_id][0]
        assert (size, source_size) == (docs[doc_id][1], sizes[source])
        assert (
            target == pytest.approx(expected[source]) and 0 <= sampled_words <= 2 * size
        )
        sampled_by_source[source] += sampled_words
    assert sampled_by_source == pytest.approx(expected, abs=0.5)


def test_shards_are_balanced_mixed_and_independent_of_partitioning(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id",
        "'a b c d' AS text",
        "if(id % 3 = 0, 'hot', string(id % 4)) AS source",
    )
    weights = weights_by_name({"hot": 3, "0": 1, "absent": 9})
    config = MixConfig(volume=0.5, max_epochs=2, block_words=8, shards=5)
    mix, repartitioned_mix = (
        plan_mix(df, weights, config) for df in (docs, docs.repartition(3))
    )
    assert collect_sorted_rows(mix.draws) == collect_sorted_rows(
        repartitioned_mix.draws
    )
    by_shard = defaultdict(list)
    for row in mix.apply(docs, "place").collect():
        assert row.place.position == len(by_shard[row.place.shard])
        by_shard[row.place.shard].append(row.source)
    assert Counter(sum(by_shard.values(), [])) == {"hot": 2250, "0": 750}
    for sources in by_shard.values():
        assert len(sources) == 600 and 0.6 < sources[:200].count("hot") / 200 < 0.9


def test_copies_of_heavily_duplicated_row_are_sampled_individually(spark, either_plan):
    docs = spark.range(15_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "'a b' AS text",
        "string(id % 3 = 0) AS source",
    )
    config = MixConfig(volume=0.8, max_epochs=2, block_words=4, shards=4)
    mix = plan_mix(docs, weights_by_name({"true": 5, "false": 3}), config)
    sampled_rows = collect_sorted_rows(
        mix.apply(docs, "place"), "place.shard", "place.position", "source"
    )
    assert [row[:2] for row in sampled_rows] == [divmod(n, 3000) for n in range(12_000)]
    copies_per_shard = Counter(
        shard for shard, _, source in sampled_rows if source == "true"
    )
    assert copies_per_shard.total() == 7500 and max(copies_per_shard.values()) < 2000
    usage_counts = Counter(
        collect_sorted_rows(mix.usage().filter("doc_id IS NULL"), "taken")
    )
    assert usage_counts == {(2,): 2500, (4,): 2500}


def test_split_quotas_assigns_each_block_once_with_hypergeometric_variance(spark):
    quotas, shards = [40_000, 0, 15_000, 1, 5003], 600
    allocations = collect_sorted_rows(
        split_quotas(table(enumerate(quotas), QUOTAS_SCHEMA), shards, seed=1)
    )
    counts = np.zeros((shards, len(quotas)), int)
    for shard, source, _, blocks in allocations:
        counts[shard, source] = blocks
    for source, quota in enumerate(quotas):
        block_ranges = sorted(row[2:] for row in allocations if row[1] == source)
        expected_starts = accumulate((blocks for _, blocks in block_ranges), initial=0)
        assert [*(start for start, _ in block_ranges), quota] == list(expected_starts)
    assert set(counts.sum(axis=1)) == {100, 101}
    shares = np.array(quotas) / sum(quotas)
    assert counts.var(axis=0) == pytest.approx(100 * shares * (1 - shares), rel=0.2)


def test_split_quotas_handles_many_sources(spark):
    quotas_df = spark.range(30_000).selectExpr(
        "int(id) AS source_index", "id % 3 AS blocks"
    )
    per_shard, per_source = Counter(), Counter()
    for shard, source, _, blocks in split_quotas(quotas_df, 100, seed=0).collect():
        per_shard[shard] += blocks
        per_source[source] += blocks
    assert per_shard == dict.fromkeys(range(100), 300)
    assert per_source == Counter({source: source % 3 for source in range(30_000)})


def test_split_quotas_handles_billions_of_blocks(spark):
    quotas_df = table(enumerate([4 * 10**9, 10**9]), QUOTAS_SCHEMA)
    blocks = [
        row[-1] for row in collect_sorted_rows(split_quotas(quotas_df, 2, seed=0))
    ]
    assert sum(blocks) == 5 * 10**9 and blocks == pytest.approx(
        [2e9, 5e8] * 2, rel=1e-3
    )


def test_edge_case_rows(spark, either_plan):
    rows = [(None, "a b", None, "Z"), (1, None, None, "Z"), (2, "", None, "a")]
    rows += [
        (3, "c d", None, None),
        (3, "c d", None, None),
        (4, "x " * 300_000, None, "é"),
    ]
    docs = with_conflicting_columns(documents(rows))
    mix = plan_mix(
        docs, round_robin_weights(5, 2, 1), MixConfig(volume=3, max_epochs=2)
    )
    expected_weights = [(None, 5), ("Z", 5), ("a", 2), ("é", 1)]
    assert (
        collect_sorted_rows(mix.sources, "origin.source", "weight") == expected_weights
    )
    assert collect_sorted_rows(mix.usage().drop("places")) == [
        (None, 2, 2, 4, 4),
        (1, 0, 2, 4, 0),
        (2, 0, 0, 0, 0),
        (3, 2, 4, 8, 4),
        (3, 2, 4, 8, 4),
        (4, 300_000, 300_000, 600_000, 600_000),
    ]
    assert collect_sorted_rows(mix.apply(docs)) == collect_sorted_rows(
        docs.union(docs).filter("text != ''")
    )


def test_empty_corpus(spark):
    mix = plan_mix(documents([]), round_robin_weights(1))
    assert mix.usage().isEmpty() and mix.apply(documents([])).isEmpty()


def test_draws_match_sequential_sampling_in_hash_order(spark):
    rows = [(n, "w " * (1 + n % 17), None, "abc"[n % 3]) for n in range(300)]
    config = MixConfig(volume=1.5, max_epochs=2, block_words=40, shards=5, exact=True)
    mix = plan_mix(documents(rows), round_robin_weights(5, 2, 1), config)
    columns = "origin.source", "xxhash64(0, document)", "document.doc_id", "size"
    by_source = defaultdict(list)
    for source, doc_hash, doc_id, size in mix.sizes.selectExpr(*columns).collect():
        by_source[source].append((doc_hash % 1024, doc_hash, doc_id, size))
    expected, block_by_draw = [], {}
    targets = expected_target_sizes(
        {source: sum(row[3] for row in docs) for source, docs in by_source.items()}
    )
    for source, docs in by_source.items():
        offset, target = 0, int(targets[source] + 0.5)
        for index, (*_, doc_id, size) in enumerate(sorted(docs) * 2):
            if offset < target:
                expected.append(
                    (doc_id, index // len(docs), min(size, target - offset))
                )
                block_by_draw[expected[-1][:2]] = source, offset // 40
            offset += size
    draws = collect_sorted_rows(mix.draws, "document.doc_id", "epoch", "taken", "shard")
    assert [draw[:3] for draw in draws] == sorted(expected)
    block_shard_pairs = {(block_by_draw[draw[:2]], draw[3]) for draw in draws}
    shard_sizes = Counter(shard for _, shard in block_shard_pairs).values()
    assert (
        len(block_shard_pairs) == len(set(block_by_draw.values()))
        and max(shard_sizes) - min(shard_sizes) <= 1
    )
