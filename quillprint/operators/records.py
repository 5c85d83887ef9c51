"""Flatten nested archive records into post and profile tables.

An archive holds one row per *fetch*, so a post or an account can occur many times. Flattening
keeps every fetch; ``get_latest_fetches`` then deduplicates them.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, when

from quillprint.operators.skew import (
    first_per_group,
    repartition_if_needed,
    needs_repartition,
)

# A record missing any of these fields is flagged as malformed, but kept with default values.
REQUIRED_POST_FIELDS = (
    "user_id",
    "text",
    "favorite_count",
    "retweet_count",
    "entities.hashtags",
    "entities.user_mentions",
    "entities.urls",
)
REQUIRED_PROFILE_FIELDS = ("followers_count", "friends_count", "verified")

# Sorting this many fetches, including their text, takes about 100 MB.
FETCHES_PER_TASK = 400_000

_FETCH_ORDER = ("fetched_at", "line_id")
_SAMPLED_PER_TASK = 100


def flatten_posts(raw: DataFrame) -> DataFrame:
    """Flatten each fetched post to its text, counts, flags and timestamps."""
    return raw.selectExpr(
        "id AS post_id",
        "user_id",
        "text",
        "coalesce(array_size(entities.hashtags), 0L) AS hashtags_count",
        "coalesce(array_size(entities.user_mentions), 0L) AS mentions_count",
        "coalesce(favorite_count, 0L) AS fav_count",
        "coalesce(retweet_count, 0L) AS rt_count",
        "entities.media IS NOT NULL AS has_media",
        "coalesce(array_size(entities.urls), 0) > 0 AS has_url",
        "coalesce(in_reply_to_status_id, 0) != 0 AS is_reply",
        "retweeted_status IS NOT NULL AS is_repost",
        f"{_any_null_expr(REQUIRED_POST_FIELDS)} AS is_malformed",
        "nullif(in_reply_to_status_id, 0) AS parent_id",
        *_existing_columns(raw, ("created_at", *_FETCH_ORDER)),
    )


def flatten_profiles(raw: DataFrame) -> DataFrame:
    """Flatten each fetched profile to its description, follow ratio and flags.

    Despite its name, ``followers_friends_ratio`` is friends per follower. A follower count of
    zero is treated as one.
    """
    return raw.selectExpr(
        "id AS user_id",
        "coalesce(description, '') AS description",
        "coalesce(friends_count / if(followers_count = 0, 1, followers_count), 0D)"
        " AS followers_friends_ratio",
        "verified IS TRUE AS is_verified",
        "coalesce(url, '') != '' AS has_profile_url",
        "protected IS TRUE AS protected",
        f"{_any_null_expr(REQUIRED_PROFILE_FIELDS)} AS is_malformed",
        *_existing_columns(raw, _FETCH_ORDER),
    )


def get_latest_fetches(fetches: DataFrame, key: str, portions: int = 0) -> DataFrame:
    """Return the full row of the latest fetch for each key.

    ``portions`` is an optional partition count from ``estimate_fetch_partitions``. On equal
    timestamps, delivered lines take precedence over archived rows, and later lines over earlier.
    """
    newest_first = ", ".join(
        f"{name} DESC NULLS LAST" for name in _existing_columns(fetches, _FETCH_ORDER)
    )
    return first_per_group(
        repartition_if_needed(fetches, portions, key), [key], newest_first
    )


def estimate_fetch_partitions(fetches: DataFrame, key: str, max_fetches: int) -> int:
    """Estimate the partitions needed to sort up to ``max_fetches`` rows; 0 defers to Spark.

    Returns 0 for small inputs, and when a sample shows that a single hot key would fill a task:
    Spark can only drop a key's older fetches map-side when it plans the shuffle itself.
    """
    num_partitions = math.ceil(max_fetches / FETCHES_PER_TASK)
    if not needs_repartition(fetches, num_partitions):
        return 0
    samples_per_task = min(_SAMPLED_PER_TASK, FETCHES_PER_TASK)
    key_counts = (
        fetches.select(key)
        .sample(samples_per_task / FETCHES_PER_TASK, seed=0)
        .groupBy(key)
        .count()
    )
    return (
        num_partitions
        if key_counts.filter(f"count > {samples_per_task}").isEmpty()
        else 0
    )


def find_missing_fields(raw: DataFrame, required: tuple[str, ...]) -> DataFrame:
    """Return a ``(record_id, field_name)`` row per required field missing from a latest fetch."""
    missing_fields = [
        when(col(path).isNull(), path.rpartition(".")[2]) for path in required
    ]
    fetches = raw.select(
        "id", "fetched_at", array_compact(array(*missing_fields)).alias("gaps")
    )
    return get_latest_fetches(fetches, "id").select(
        col("id").alias("record_id"), explode("gaps").alias("field_name")
    )


def _any_null_expr(fields: tuple[str, ...]) -> str:
    return " OR ".join(f"{field} IS NULL" for field in fields)


def _existing_columns(df: DataFrame, names: tuple[str, ...]) -> list[str]:
    return [name for name in names if name in df.columns]
