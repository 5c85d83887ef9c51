"""Tests for post selection when sort parallelism scales with fetch count. Posts are synthetic."""

from datetime import datetime

import pytest

from quillprint import Archive, Corpus, Timeline
from quillprint.learning import words
from quillprint.operators import records, skew, timelines
from quillprint.operators.annotators import RuleAnnotator
from tests.builders import post, profile, collect_sorted_rows, write_archive
from tests.metrics import max_shuffled_rows_by_keys

SELECTION_TASKS = [
    "learned_annotator_features",
    "deliveries_to_predictions",
    "stream_score_roster_files",
    "timeline_limit_sweep",
    "author_features",
    "cluster_authors",
    "refresh_features",
    "learned_text_classifier",
    "class_distances",
    "train_evaluate_gold",
]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(timelines, "POSTS_PER_TASK", 200)
    monkeypatch.setattr(records, "FETCHES_PER_TASK", 200)


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 100, -1])
def test_pruning_skewed_author_preserves_exact_results(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    initial_authors = {n: n % 50 if n % 4 == 1 else 0 for n in range(2000)}
    # Later fetches reassign or null out the author of the latest posts up to the cutoff.
    updated_authors = {n: 7 if n % 2 else None for n in range(1700, 1800)}
    posts = [post(n, author) for n, author in initial_authors.items()]
    posts += [
        post(n, author, fetched_at=datetime(2030, 1, 1))
        for n, author in updated_authors.items()
    ]
    archive_dir = write_archive(tmp_path, posts=posts, profiles=map(profile, range(50)))
    corpus = Corpus.from_archive(
        Archive(spark, archive_dir), Timeline(limit=5, cutoff=1799)
    )

    def get_latest_posts(author):
        post_ids = [
            n
            for n, user_id in (initial_authors | updated_authors).items()
            if user_id == author and n < 1800
        ]
        return [(author, n) for n in post_ids[-5:]]

    for n_authors, authors_df in ((50, None), (10, spark.range(10).toDF("user_id"))):
        retained_df = corpus.retained_posts(authors_df).select("user_id", "post_id")
        assert collect_sorted_rows(retained_df) == [
            row for author in range(n_authors) for row in get_latest_posts(author)
        ]
        assert (
            broadcast_bytes < 0
            or max_shuffled_rows_by_keys(retained_df)["user_id"] < 500
        )


def test_posts_are_deduplicated_before_shuffle(spark, tmp_path):
    posts = [*(post(n, n % 9) for n in range(100)), *[post(100, 1)] * 2000]
    archive_dir = write_archive(tmp_path, posts=posts, profiles=map(profile, range(9)))
    retained_df = Corpus.from_archive(Archive(spark, archive_dir)).retained_posts()
    assert (
        max_shuffled_rows_by_keys(retained_df)["post_id"] == retained_df.count() == 101
    )
