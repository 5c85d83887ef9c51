"""Post and profile reports: flattening, ingestion, timelines, search and replies."""

from pyspark.sql import DataFrame, SparkSession

from quillprint.columns import POST_COLUMNS, PROFILE_COLUMNS
from quillprint.operators import records, replies, search, timelines
from quillprint.operators.rosters import INFERENCE_ROSTER
from quillprint.operators.skew import broadcast_if_small, repartition_small_input
from quillprint.plans import fetching
from quillprint.plans.ingestion import (
    overwrite_with_latest,
    merge_delivery,
    store_delivery,
)
from quillprint.queries.inputs import Inputs
from quillprint.session import materialize
from quillprint.sources.author_store import AuthorStore
from quillprint.sources.deliveries import (
    LINE_KEY,
    Delivery,
    parse_post_lines,
    parse_profile_lines,
)
from quillprint.sources.tables import KeyedTable


def flatten_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest fetch of each archived post, flattened to text, counts and flags."""
    return Inputs(spark, folder).posts().selectExpr(*POST_COLUMNS)


def profile_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the description, follow ratio and flags from each account's latest profile."""
    return Inputs(spark, folder).profiles().selectExpr(*PROFILE_COLUMNS)


def malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """List the required fields missing from stored posts and profiles, which get default values."""
    inputs = Inputs(spark, folder)

    def get_missing_fields(
        table_name: str, required_fields: tuple[str, ...]
    ) -> DataFrame:
        missing = records.find_missing_fields(inputs.table(table_name), required_fields)
        return missing.selectExpr(f"'{table_name}' AS table_name", "*")

    return get_missing_fields("posts", records.REQUIRED_POST_FIELDS).union(
        get_missing_fields("profiles", records.REQUIRED_PROFILE_FIELDS)
    )


def ingest_post_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a raw post delivery as flattened rows, quarantining lines without a valid post."""
    inputs = Inputs(spark, folder)
    delivery = parse_post_lines(repartition_small_input(inputs.table("post_lines")))
    stored = store_delivery(delivery, f"{inputs.workspace}/delivery")
    return stored.records.selectExpr("line_id", *POST_COLUMNS)


def ingest_profile_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a raw profile delivery as flattened rows, quarantining failed lookups."""
    inputs = Inputs(spark, folder)
    delivery = parse_profile_lines(
        repartition_small_input(inputs.table("profile_lines"))
    )
    stored = store_delivery(delivery, f"{inputs.workspace}/delivery")
    return stored.records.selectExpr("line_id", *PROFILE_COLUMNS)


def merge_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivery into the post table and return all posts with their ``outcome``."""
    inputs = Inputs(spark, folder)
    archived = records.flatten_posts(inputs.table("posts"))
    delivery = parse_post_lines(repartition_small_input(inputs.table("post_lines")))
    return _merge_with_outcomes(archived, delivery, POST_COLUMNS, inputs.workspace)


def merge_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivery into the profile table and return all profiles with their ``outcome``."""
    inputs = Inputs(spark, folder)
    archived = records.flatten_profiles(inputs.table("profiles"))
    delivery = parse_profile_lines(
        repartition_small_input(inputs.table("profile_lines"))
    )
    return _merge_with_outcomes(archived, delivery, PROFILE_COLUMNS, inputs.workspace)


def retained_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each public account's latest posts up to the snapshot cutoff, excluding reposts."""
    return (
        Inputs(spark, folder).retained_posts().select("user_id", "post_id", "recency")
    )


def fetch_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """Load the author store, upsert the delivery and fetch the unlabelled authors' posts."""
    inputs = Inputs(spark, folder)
    store = AuthorStore(spark, f"{inputs.workspace}/by-author")
    store.load(records.flatten_posts(inputs.table("posts")))
    fetching.merge_post_delivery(
        store, parse_post_lines(repartition_small_input(inputs.table("post_lines")))
    )
    profiles = records.flatten_profiles(inputs.table("profiles"))
    roster = inputs.roster(INFERENCE_ROSTER)
    return fetching.fetch_timelines(
        spark,
        store.path,
        roster,
        cutoff=timelines.SNAPSHOT_CUTOFF,
        profile_fetches=profiles,
    )


def timeline_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the posts removed by the cutoff, limit and repost filter for each public account."""
    inputs = Inputs(spark, folder)
    return timelines.timeline_funnel(
        inputs.posts(), inputs.profiles(), timelines.SNAPSHOT
    )


def search_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the posts whose text contains each search term."""
    inputs = Inputs(spark, folder)
    return search.search_posts(inputs.posts(), inputs.table("search_terms"))


def replies_received(spark: SparkSession, folder: str) -> DataFrame:
    """Count the replies to each author's retained posts and the distinct other users replying."""
    inputs = Inputs(spark, folder)
    posts = materialize(
        inputs.posts().select("post_id", "user_id", "parent_id", "is_repost")
    )
    public_accounts = timelines.get_public_accounts(inputs.profiles())
    return replies.replies_received(
        posts, timelines.retained_posts(posts, public_accounts, timelines.SNAPSHOT)
    )


def reply_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the thread root, reply depth and thread size for each post."""
    return replies.reply_threads(Inputs(spark, folder).posts())


def _merge_with_outcomes(
    archived: DataFrame, delivery: Delivery, columns: tuple[str, ...], workspace: str
) -> DataFrame:
    spark, key_col = archived.sparkSession, columns[0]
    target_table = KeyedTable(spark, f"{workspace}/latest", [key_col])
    overwrite_with_latest(target_table, archived)
    quarantine = KeyedTable(spark, f"{workspace}/quarantine", LINE_KEY)
    outcomes = merge_delivery(target_table, delivery, quarantine).select(
        key_col, "outcome"
    )
    return (
        target_table.read()
        .join(broadcast_if_small(outcomes), key_col, "left")
        .selectExpr(*columns, "coalesce(outcome, 'kept') AS outcome")
    )
