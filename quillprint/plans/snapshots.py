"""Backfill month-end snapshots of every author's post features."""

import uuid
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from quillprint.columns import POST_FEATURES
from quillprint.functions.vectors import date_array
from quillprint.operators.features import compute_post_features_by_view
from quillprint.operators.skew import matching
from quillprint.operators.timelines import (
    POST_LIMIT,
    get_public_accounts,
    with_month_views,
)
from quillprint.plans.corpus import Corpus
from quillprint.sources.filesystem import FileSystem

MONTHS_PER_JOB = 12

_SCHEMA = "month_start date, user_id bigint, n_posts bigint, " + ", ".join(
    f"{name} double" for name in POST_FEATURES
)


def month_end_features(
    corpus: Corpus, months: list[date], limit: int = POST_LIMIT
) -> DataFrame:
    """Compute features over each author's ``limit`` newest posts as of the end of each month.

    ``months`` must be sorted. Each post is annotated once, even if it appears in several snapshots.
    """
    public_posts = matching(
        corpus.posts, get_public_accounts(corpus.profiles), "user_id"
    )
    posts = with_month_views(public_posts, months, limit, corpus.n_fetches).filter(
        "NOT is_repost"
    )
    return compute_post_features_by_view(
        posts, corpus.annotator, len(months)
    ).selectExpr(
        f"{date_array(months)}[view] AS month_start",
        "user_id",
        "n_posts",
        *POST_FEATURES,
    )


def backfill_snapshots(
    corpus: Corpus,
    path: str,
    limit: int = POST_LIMIT,
    months_per_job: int = MONTHS_PER_JOB,
) -> list[date]:
    """Write one partition for each missing month, and return the months written.

    Each job annotates the posts for its months once and commits its partitions before the next
    job starts. An interruption loses at most one job, and a rerun skips completed months.
    """
    fs = FileSystem(corpus.spark, path)
    fs.make_folder(path)
    existing_partitions = set(fs.names(path))
    months = (
        corpus.posts.selectExpr("trunc(created_at, 'MONTH')")
        .distinct()
        .dropna()
        .collect()
    )
    pending_months = sorted(
        month
        for (month,) in months
        if _partition_dir_name(month) not in existing_partitions
    )
    for batch in map(list, batched(pending_months, months_per_job)):
        staging_path = f"{path}/_staged-{uuid.uuid4().hex}"
        try:
            snapshots = month_end_features(corpus, batch, limit)
            snapshots.write.partitionBy("month_start").parquet(staging_path)
            for partition_dir in map(_partition_dir_name, batch):
                fs.make_folder(f"{staging_path}/{partition_dir}")
                fs.move(f"{staging_path}/{partition_dir}", f"{path}/{partition_dir}")
        finally:
            fs.remove(staging_path)
    return pending_months


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read all completed months of a backfill; filtering on ``month_start`` prunes partitions."""
    snapshots = spark.read.schema(_SCHEMA).parquet(path)
    return snapshots.selectExpr("month_start", "* EXCEPT (month_start)")


def _partition_dir_name(month: date) -> str:
    return f"month_start={month.isoformat()}"
