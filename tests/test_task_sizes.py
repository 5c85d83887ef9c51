"""Test that tokenization parallelism scales with post count, regardless of session settings."""

import pytest

from quillprint.learning import words
from quillprint.operators import timelines
from quillprint.operators.annotators import RuleAnnotator
from quillprint.queries.catalogue import REPORTS

AGGREGATING_TASKS = [
    "linguistic_features",
    "stream_model_update",
    "full_history_features",
    "deliveries_to_predictions",
    "stream_score_roster_files",
    "timeline_limit_sweep",
    "author_features",
    "cluster_authors",
    "refresh_features",
    "monthly_feature_snapshots",
    "learned_text_classifier",
    "class_distances",
    "train_evaluate_gold",
    "stream_live_predictions",
]


@pytest.mark.parametrize("name", AGGREGATING_TASKS)
def test_partitions_scale_with_post_count_and_are_keyed_by_author(
    spark, awkward_archive, monkeypatch, name
):
    assignments = []

    def capture_partitions(*args):
        assignments.extend(
            args[-1].selectExpr("user_id", "spark_partition_id() AS task").collect()
        )
        raise RuntimeError("The posts were measured.")

    monkeypatch.setattr(timelines, "POSTS_PER_TASK", 5)
    monkeypatch.setattr(RuleAnnotator, "annotate_posts", capture_partitions)
    monkeypatch.setattr(words, "term_counts", capture_partitions)
    with pytest.raises(Exception, match="The posts were measured"):
        REPORTS[name](spark, awkward_archive)
    assert len({row.task for row in assignments}) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert len(set(assignments)) == len({row.user_id for row in assignments})
