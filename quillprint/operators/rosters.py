"""Cleaning and validation of rosters (lists of authors and their labels)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quillprint.functions import named_columns
from quillprint.functions.labels import is_standard_type
from quillprint.operators.timelines import DROP_REASONS

TRAINING_ROSTER = "corpus"
GOLD_ROSTER = "gold"
INFERENCE_ROSTER = "inference"


def get_distinct_authors(roster: DataFrame) -> DataFrame:
    """Return the roster's distinct non-null ``user_id`` values, regardless of label."""
    return roster.filter("user_id IS NOT NULL").select("user_id").distinct()


def resolve_author_labels(
    roster: DataFrame, keys: Sequence[str] = ("user_id",), **extra_aggs: str
) -> DataFrame:
    """Return one row per author with ``mbti`` (null if missing or conflicting) and ``extra_aggs``."""
    return (
        roster.filter("user_id IS NOT NULL")
        .groupBy(*keys)
        .agg(
            *named_columns(
                mbti="if(min(mbti) = max(mbti), min(mbti), NULL)", **extra_aggs
            )
        )
    )


def labelled_authors(
    roster: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Return the authors with exactly one distinct label. Labels are not normalized."""
    return resolve_author_labels(roster, keys).filter("mbti IS NOT NULL")


def find_rejected_roster_entries(
    roster: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Return distinct entries with a missing ID or conflicting labels, with a count and reason."""
    return (
        roster.groupBy(*keys, "mbti")
        .agg(*named_columns(listings="count(*)"))
        .selectExpr(
            "*",
            f"""CASE WHEN user_id IS NULL THEN 'missing_id'
                WHEN count(mbti) OVER (PARTITION BY {", ".join(keys)}) > 1
                THEN 'conflicting_labels' END AS reason""",
        )
        .filter("reason IS NOT NULL")
    )


def roster_issues(rosters: DataFrame) -> DataFrame:
    """Return the authors in each ``roster_name`` with data quality issues to review before training.

    Flags duplicate entries; conflicting, missing or non-standard labels; and gold authors who
    also appear in the training roster (data leakage).
    """
    return (
        rosters.filter("user_id IS NOT NULL")
        .groupBy("roster_name", "user_id")
        .agg(
            *named_columns(
                listings="count(*)",
                is_repeated="count(*) > 1",
                has_conflict="coalesce(min(mbti) != max(mbti), false)",
                lacks_label=f"roster_name IN ('{TRAINING_ROSTER}', '{GOLD_ROSTER}') AND count(mbti) = 0",
                has_unknown_label=f"count_if(NOT {is_standard_type('mbti')}) > 0",
            )
        )
        .selectExpr(
            "*",
            f"""roster_name = '{GOLD_ROSTER}'
                AND bool_or(roster_name = '{TRAINING_ROSTER}') OVER (PARTITION BY user_id) AS is_leaked""",
        )
        .filter(
            "is_repeated OR has_conflict OR lacks_label OR has_unknown_label OR is_leaked"
        )
    )


def roster_coverage(authors: DataFrame) -> DataFrame:
    """Count kept and dropped authors per ``roster_name`` and ``mbti``, based on their drop ``reason``."""
    return (
        authors.fillna("(none)", "mbti")
        .groupBy("roster_name", "mbti")
        .agg(
            *named_columns(
                listed="count(*)",
                **{reason: f"count_if(reason = '{reason}')" for reason in DROP_REASONS},
                kept="count_if(reason IS NULL)",
                kept_share="count_if(reason IS NULL) / count(*)",
            )
        )
    )
