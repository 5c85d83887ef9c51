"""Maintain an archive bucketed by author and fetch a roster's timelines from it."""

import logging

from pyspark.sql import DataFrame, SparkSession

from quillprint.columns import POST_COLUMNS
from quillprint.operators.records import (
    flatten_posts,
    flatten_profiles,
    get_latest_fetches,
)
from quillprint.operators.rosters import get_distinct_authors
from quillprint.operators.skew import matching
from quillprint.operators.timelines import POST_LIMIT, Timeline, get_public_accounts
from quillprint.plans.classifier import Roster, validate_paths, resolve_roster
from quillprint.plans.ingestion import overwrite_with_latest, merge_delivery
from quillprint.session import materialize
from quillprint.sources.archive import Archive
from quillprint.sources.author_store import AuthorStore
from quillprint.sources.deliveries import LINE_KEY, Delivery
from quillprint.sources.tables import KeyedTable

log = logging.getLogger(__name__)

_POST_DETAIL_COLUMNS = [
    name for name in POST_COLUMNS if name not in ("user_id", "post_id", "is_repost")
]


def bootstrap_store(store: AuthorStore, archive: Archive) -> None:
    """Load an archive's posts and profiles into a store, skipping tables that already exist."""
    if not store.exists():
        store.load(flatten_posts(archive.table("posts")))
    if not store.profiles.exists():
        overwrite_with_latest(
            store.profiles, flatten_profiles(archive.table("profiles"))
        )


def merge_post_delivery(store: AuthorStore, delivery: Delivery) -> None:
    """Merge a post delivery into a store, quarantining rejected lines in ``unusable-lines``."""
    spark = delivery.records.sparkSession
    KeyedTable(spark, f"{store.path}/unusable-lines", LINE_KEY).upsert(
        delivery.rejected
    )
    log.info(
        "The delivery changed %d posts in %s.",
        store.merge(delivery.records),
        store.path,
    )


def merge_profile_delivery(store: AuthorStore, delivery: Delivery) -> None:
    """Merge a profile delivery into a store, quarantining rejected lines in ``unusable-lookups``."""
    spark = delivery.records.sparkSession
    quarantine = KeyedTable(spark, f"{store.path}/unusable-lookups", LINE_KEY)
    merge_delivery(store.profiles, delivery, quarantine)


def fetch_timelines(
    spark: SparkSession,
    store_path: str,
    roster: Roster,
    limit: int | None = POST_LIMIT,
    cutoff: int | None = None,
    profile_fetches: DataFrame | None = None,
) -> DataFrame:
    """Return the original posts of a roster's public authors.

    Only each author's ``limit`` newest posts up to ``cutoff`` are considered. ``profile_fetches``
    contains flattened profile lookups; if None, the store's profiles are used. When a limit is
    set, ``recency`` is the post's rank in its timeline, including reposts.
    """
    validate_paths([roster], None)
    store = AuthorStore(spark, store_path)
    authors = get_distinct_authors(resolve_roster(spark, roster))
    if profile_fetches is None:
        profiles = store.profiles.look_up(materialize(authors))
    else:
        profiles = get_latest_fetches(
            matching(profile_fetches, authors, "user_id"), "user_id"
        )
    posts = store.timelines(
        materialize(get_public_accounts(profiles)), Timeline(limit, cutoff)
    )
    return posts.select(
        "user_id", "post_id", *(["recency"] if limit else []), *_POST_DETAIL_COLUMNS
    )
