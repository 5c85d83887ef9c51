"""Tests for physical plan properties that matter on a cluster."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest

from quillprint import Archive, Corpus, InputError, Timeline
from quillprint.operators import centroids, skew, timelines
from quillprint.operators.annotators import RuleAnnotator
from quillprint.operators.entities import Gazetteer
from quillprint.operators.features import (
    compute_full_history_features,
    compute_post_features,
)
from quillprint.operators.lexicon import Lexicon
from quillprint.operators.replies import replies_received
from quillprint.plans.refresh import Refresh
from quillprint.queries import features, records
from quillprint.session import (
    materialize,
    materialize_with_metrics,
    create_scratch_dir,
    get_shared_dir,
    short_lived_folder,
)
from quillprint.sources.tables import KeyedTable
from tests.builders import (
    line,
    post,
    profile,
    collect_sorted_rows,
    setting,
    table,
    write_archive,
)
from tests.metrics import (
    count_scanned_rows,
    max_shuffled_rows_by_column,
    max_shuffled_rows_by_keys,
)


@pytest.fixture
def plan(spark, capsys):
    def get_physical_plan(df):
        with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def shuffle_keys(plan_text):
    matches = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan_text)
    return sorted(re.sub(r"#\d+L?", "", keys) for keys in matches)


def test_selection_prunes_columns_and_applies_group_limit_before_each_shuffle(
    spark, archive, plan
):
    plan_text = plan(records.retained_posts(spark, archive))
    assert "LessThanOrEqual(id,1297503860567801856)" in plan_text
    assert "text:string" not in plan_text and "entities:" not in plan_text
    assert (
        len(re.findall(r"WindowGroupLimit .* Partial", plan_text))
        == len(shuffle_keys(plan_text))
        == 3
    )


def test_text_is_tokenised_once_in_the_jvm_and_tokens_are_not_shuffled(
    spark, archive, plan
):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan_text = plan(features.linguistic_features(spark, archive))
    assert plan_text.count("regexp_extract_all") == 1
    assert shuffle_keys(plan_text) == ["post_id", "user_id", "user_id"]
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan_text)


@pytest.fixture
def crowd(spark, tmp_path):
    """Return a corpus of 1,000 authors with ten posts each."""
    posts = [post(n, n % 1000) for n in range(10_000)]
    archive_dir = write_archive(
        tmp_path, posts=posts, profiles=map(profile, range(1000))
    )
    return Corpus.from_archive(Archive(spark, archive_dir))


def test_extraction_shuffles_only_fetches_of_requested_authors(spark, crowd):
    assert (
        max_shuffled_rows_by_keys(crowd.features(spark.range(10).toDF("user_id")))[
            "post_id"
        ]
        == 100
    )


def test_non_broadcast_roster_prefilters_posts_before_shuffling_text(
    spark, crowd, nothing_is_small
):
    posts_df = crowd.retained_posts(spark.range(100).toDF("user_id"))
    assert 1000 <= max_shuffled_rows_by_column(posts_df)["text"] < 1000 + 0.02 * 9000
    assert collect_sorted_rows(posts_df, "post_id") == [
        (n,) for n in range(10_000) if n % 1000 < 100
    ]


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, -1])
def test_extraction_shuffles_only_profiles_of_requested_authors(
    spark, crowd, monkeypatch, broadcast_bytes
):
    shuffle_counts = []

    def materialize_spy(df):
        shuffle_counts.append(max_shuffled_rows_by_column(df)["protected"])
        return materialize(df)

    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr("quillprint.plans.corpus.materialize", materialize_spy)
    (cohort,) = crowd.extract(listed=spark.range(990, 1002).toDF("user_id"))
    assert (cohort.n_usable, cohort.n_listed) == (10, 12)
    assert 10 <= max(shuffle_counts) <= 20


@pytest.mark.parametrize("size", [0, 1000])
def test_materialize_with_metrics_runs_no_extra_jobs(spark, size):
    def run_and_count_jobs(action):
        jobs_before = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()
        result = action(spark.range(1000).filter(f"id < {size}").groupBy("id").count())
        return (
            result,
            spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs() - jobs_before,
        )

    (_, metrics), n_jobs = run_and_count_jobs(
        lambda df: materialize_with_metrics(df, odd="count_if(id % 2 = 1)")
    )
    assert (
        metrics == {"odd": size // 2} and n_jobs == run_and_count_jobs(materialize)[1]
    )


def test_refresh_shuffles_only_fetches_of_affected_author(spark, crowd, tmp_path):
    post_lines_df = table([line(1, {"id": 10_000, "user": {"id": 7}})], "post_lines")
    authors_df = spark.range(1000).toDF("user_id")
    profile_lines_df = table([], "profile_lines")
    refresh = Refresh.from_lines(
        crowd, authors_df, post_lines_df, profile_lines_df, f"{tmp_path}/quarantine"
    )
    assert max(max_shuffled_rows_by_keys(refresh._features()).values()) == 11


@pytest.mark.parametrize("partitions", ["8", "100"])
def test_full_history_shuffles_posts_and_only_lemmas_of_skewed_authors(
    spark, partitions
):
    text_expr = "concat_ws(' ', transform(sequence(1, 9), n -> repeat('x', 1 + int(id * n % 50))))"
    count_columns = ["hashtags_count", "mentions_count", "fav_count", "rt_count"]
    posts_df = spark.range(30_000).selectExpr(
        "id AS post_id",
        "if(id % 3 = 0, 0, 1 + id % 97) AS user_id",
        f"{text_expr} AS text",
        *(
            f"0 AS {name}"
            for name in (*count_columns, "has_media", "has_url", "is_reply")
        ),
    )
    annotator = RuleAnnotator(
        Lexicon(table([], "lexicon")), Gazetteer(table([], "gazetteer"))
    )
    with setting(spark, "spark.sql.shuffle.partitions", partitions):
        features_df = compute_full_history_features(posts_df, annotator, posts_df)
        shuffle_counts = max_shuffled_rows_by_keys(features_df)
    # The skewed author is split into three parts, each with 50 lemma rows and one totals row.
    assert (
        shuffle_counts["user_id part"] == 30_000
        and 97 + 51 < shuffle_counts["user_id shared"] <= 97 + 3 * 51
    )
    assert set(shuffle_counts) == {"user_id part", "user_id shared", "user_id"}
    assert {round(row.vocab_size * row.n_posts) for row in features_df.collect()} == {
        50
    }


def test_salted_join_distributes_hot_key_without_aqe(spark, nothing_is_small):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "16"),
    ):
        joined_df = skew.look_up(skewed_df, lookup_df, ["key"], "id", "left")
        joined_rows = collect_sorted_rows(
            joined_df.selectExpr("id", "value", "spark_partition_id()")
        )
    assert max(Counter(row[2] for row in joined_rows).values()) < 1.3 * 30_000 / 16
    assert [row[:2] for row in joined_rows] == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left"), "id", "value"
    )


@pytest.mark.parametrize("wanted", [0, 30, 5000, 18_000])
def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, wanted
):
    monkeypatch.setattr(skew, "FILTER_KEYS", 5000)
    keys_df = spark.range(wanted).selectExpr("int(5 * id) AS id")
    candidates_df = skew.bloom_prefilter(spark.range(100_000), keys_df, "id")
    ids = [row.id for row in candidates_df.collect()]
    assert len(set(ids)) == len(ids) and set(ids) >= set(range(0, 5 * wanted, 5))
    assert len(ids) - wanted < 0.02 * (100_000 - wanted)


@pytest.mark.parametrize("filter_keys", [skew.FILTER_KEYS, 120])
def test_bloom_filter_split_assigns_each_row_to_exactly_one_output(
    spark, monkeypatch, filter_keys
):
    monkeypatch.setattr(skew, "FILTER_KEYS", filter_keys)
    rows = [(None,), *zip(range(3000))]
    keys = list(zip(range(500, 2500, 10)))
    candidates_df, unmatched_dfs = skew.split_by_bloom_filter(
        table(rows, "id bigint"), table(keys, "id bigint"), "id"
    )
    candidate_rows = collect_sorted_rows(candidates_df)
    assert set(keys) <= set(candidate_rows) and len(candidate_rows) < 250
    assert Counter(
        candidate_rows
        + [row for df in unmatched_dfs for row in collect_sorted_rows(df)]
    ) == Counter(rows)


def test_lookup_scans_only_files_containing_requested_keys(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "20"),
    ):
        keyed_table.replace(spark.range(20_000).repartition(4, "id"), in_key_order=True)
    matched_df = keyed_table.look_up(table([(3,), (19_990,), (None,)], "id bigint"))
    assert (
        collect_sorted_rows(matched_df) == [(3,), (19_990,)]
        and count_scanned_rows(matched_df) < 3000
    )


def test_scoring_needs_no_shuffle_or_join(spark, plan):
    model_df = table([("A", 1.0)], "mbti string, x double")
    authors_df = spark.range(9).selectExpr("id AS user_id", "id AS x")
    plan_text = plan(centroids.predict(authors_df, model_df, ["x"]))
    assert not re.search("Exchange|Join", plan_text)


def test_top_per_group_with_large_limit_is_salted_and_exact(spark, plan):
    df = spark.range(3000).selectExpr("id", "id % 2 AS side")
    top_df = skew.top_per_group(df, ["side"], "id DESC", 1200, "place")
    assert len(shuffle_keys(plan(top_df))) == 2
    assert collect_sorted_rows(top_df, "id") == [(n,) for n in range(600, 3000)]


def test_high_parallelism_prunes_skewed_authors_early_without_changing_results(
    spark, plan, monkeypatch
):
    posts_df = spark.range(3000).selectExpr(
        "id AS post_id", "if(id % 3 = 0, 0, id % 100) AS user_id"
    )
    timeline = Timeline(limit=20)
    expected_rows = collect_sorted_rows(timeline.select(posts_df))
    monkeypatch.setattr(timelines, "SAMPLE_ONE_IN", 3)
    assert "floor_id" in plan(timeline.select(posts_df))
    assert collect_sorted_rows(timeline.select(posts_df)) == expected_rows


@pytest.fixture
def small_skew_counts(spark, nothing_is_small):
    """Lower the AQE thresholds so that a partition of a few kilobytes can count as skewed."""
    with (
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"),
        setting(spark, "spark.sql.shuffle.partitions", "32"),
    ):
        yield


def test_aqe_splits_skewed_join_on_post_with_many_replies(
    spark, plan, small_skew_counts
):
    posts_df = spark.range(60_000, numPartitions=4).selectExpr(
        "id AS post_id", "id AS user_id", "if(id % 3 = 0, 1, id - 1) AS parent_id"
    )
    reply_counts_df = replies_received(posts_df, posts_df.filter("post_id < 50"))
    assert max(row.replies for row in reply_counts_df.collect()) == 20_001
    assert "skew=true" in plan(reply_counts_df)


def test_aqe_splits_skewed_join_of_frequent_words_with_large_lexicon(
    spark, plan, small_skew_counts
):
    posts_df = spark.range(30_000, numPartitions=4).selectExpr(
        "id AS post_id", "id AS user_id", "concat('der a', id, ' b', id) AS text"
    )
    lexicon = Lexicon(table([("der", "der", "ADJ")], "lexicon"))
    annotator = RuleAnnotator(lexicon, Gazetteer(table([], "gazetteer")))
    features_df = compute_post_features(posts_df, annotator, ["adjectives"])
    assert {row.adjectives for row in features_df.collect()} == {1}
    assert "skew=true" in plan(features_df)


def test_fits_broadcast_checks_table_size_in_bytes(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10_000)
    assert skew.fits_broadcast(spark.range(100).selectExpr("string(id) AS text"))
    assert not skew.fits_broadcast(
        spark.range(100).selectExpr("repeat(id, 500) AS text")
    )


def test_scratch_dir_is_created_under_shared_dir(spark, tmp_path):
    with (
        setting(spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"),
        setting(spark, "spark.checkpoint.dir", f"file:{tmp_path}/"),
    ):
        scratch_dir = create_scratch_dir(spark, "job")
        with short_lived_folder(spark, "bulk") as temp_dir:
            spark.range(1).write.parquet(f"{temp_dir}/rows")
    assert [f"file:{path}" for path in tmp_path.iterdir()] == [scratch_dir]


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
