"""Selection of the posts that an author's features are built from."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from quillprint.errors import InputError
from quillprint.functions import named_columns
from quillprint.functions.vectors import array, date_array
from quillprint.operators.records import get_latest_fetches
from quillprint.operators.skew import (
    hash_sample,
    repartition_if_needed,
    look_up,
    needs_repartition,
    bloom_prefilter,
    top_per_group,
)
from quillprint.session import materialize, store

# The standard snapshot: an account's 120 newest posts up to this post id of 23 August 2020.
POST_LIMIT = 120
SNAPSHOT_CUTOFF = 1297503860567801856

# Each task emits up to `limit` posts per high-volume author. Above this many shuffle partitions,
# even that overloads a single reducer, so posts are first pruned using a 1-in-N sample.
SAMPLE_ONE_IN = 10_000

# The aggregation state for this many posts takes a few hundred megabytes.
POSTS_PER_TASK = 100_000

DROP_REASONS = ("unavailable", "protected", "no_posts")

# High-volume authors are pruned so that roughly this many of them fit in one task.
_PROLIFIC_PER_TASK = 8


@dataclass(frozen=True)
class Timeline:
    """An account's ``limit`` highest post ids up to ``cutoff``; ``None`` disables either bound."""

    limit: int | None = POST_LIMIT
    cutoff: int | None = None

    def __post_init__(self) -> None:
        if self.limit is not None and self.limit < 1:
            raise InputError(f"The limit must be at least one post, not {self.limit}.")

    @property
    def within_cutoff(self) -> str:
        """SQL predicate for posts at or before the cutoff; Spark pushes it down to the scan."""
        return "true" if self.cutoff is None else f"post_id <= {self.cutoff:d}"

    def select(self, posts: DataFrame) -> DataFrame:
        """Return timeline posts, including reposts, with a ``recency`` rank if a limit is set."""
        eligible = posts.filter(f"{self.within_cutoff} AND user_id IS NOT NULL")
        if self.limit is None:
            return eligible
        if (
            int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            > SAMPLE_ONE_IN
        ):
            sample = hash_sample(eligible, "post_id", 1, SAMPLE_ONE_IN)
            eligible = _prune_old_posts(eligible, sample, self.limit)
        return top_per_group(
            eligible, ["user_id"], "post_id DESC", self.limit, "recency"
        )

    def originals(self, posts: DataFrame) -> DataFrame:
        """Return timeline posts excluding reposts, which still count towards the limit."""
        return self.select(posts).filter("NOT is_repost")


SNAPSHOT = Timeline(cutoff=SNAPSHOT_CUTOFF)
ROLLING = Timeline()
WHOLE_HISTORY = Timeline(limit=None)


def get_public_accounts(profiles: DataFrame) -> DataFrame:
    """Return the ``user_id`` of every account that has a profile and is not protected."""
    return profiles.filter("NOT protected").select("user_id")


def retained_posts(
    posts: DataFrame, accounts: DataFrame, timeline: Timeline
) -> DataFrame:
    """Return the original timeline posts of ``accounts``, a table of distinct ``user_id``.

    The join runs after the limit, so it reuses that partitioning and avoids skew on ``user_id``.
    """
    return timeline.originals(posts).join(accounts, "user_id")


def repartition_by_author(posts: DataFrame, max_posts: int, *parts: str) -> DataFrame:
    """Repartition up to ``max_posts`` posts so each task's aggregation state fits in memory.

    The input must not be skewed: timelines must be limited, or split by the ``parts`` columns.
    """
    return repartition_if_needed(posts, max_posts / POSTS_PER_TASK, "user_id", *parts)


def prepare_timeline_candidates(
    posts: DataFrame, fetches: DataFrame, timeline: Timeline, max_posts: int
) -> DataFrame:
    """Return candidate ``posts`` for a limited timeline, repartitioning large inputs by author.

    Timeline selection and aggregation then reuse that partitioning. ``posts`` is the deduplicated
    form of ``fetches``, which is sampled to prune high-volume authors' older posts pre-shuffle.
    """
    if timeline.limit is None or not needs_repartition(
        posts, max_posts / POSTS_PER_TASK
    ):
        return posts
    is_eligible = f"{timeline.within_cutoff} AND user_id IS NOT NULL"
    sample_one_in = POSTS_PER_TASK // (_PROLIFIC_PER_TASK * timeline.limit)
    sample = get_latest_fetches(
        hash_sample(fetches, "post_id", 1, sample_one_in), "post_id"
    )
    recent = _prune_old_posts(
        posts.filter(is_eligible), sample.filter(is_eligible), timeline.limit
    )
    return repartition_by_author(recent, max_posts)


def prefilter_fetches_by_author(
    fetches: DataFrame, author_ids: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Return all fetches of posts ever attributed to the authors, with up to 1% false positives.

    A later fetch can name another author, so filtering on ``user_id`` alone is not enough. Text
    is never shuffled, and with ``can_broadcast`` the ids are not shuffled either.
    """
    ids = fetches.select("post_id", "user_id")
    if can_broadcast:
        attributed = ids.join(broadcast(author_ids), "user_id", "left_semi")
    else:
        candidates = bloom_prefilter(ids, author_ids, "user_id")
        attributed = store(
            look_up(candidates, author_ids, ["user_id"], "post_id", "semi"), "ids"
        )
    return bloom_prefilter(fetches, attributed, "post_id")


def get_latest_posts(
    fetches: DataFrame, author_ids: DataFrame | None = None, portions: int = 0
) -> DataFrame:
    """Return the latest fetch of each post for timeline selection, with repost text set to null.

    ``author_ids``, which must pass ``fits_broadcast``, filters the result to those authors. A
    later fetch can name another author, so other authors' fetches still enter deduplication,
    with their text also nulled before the shuffle. ``portions`` goes to ``get_latest_fetches``.
    """
    is_requested = lit(True)
    if author_ids is not None:
        is_requested = col("user_id").isin(broadcast(author_ids))
    masked = fetches.withColumn("is_wanted", is_requested).withColumn(
        "text", expr("if(is_wanted AND NOT is_repost, text, NULL)")
    )
    return (
        get_latest_fetches(masked, "post_id", portions)
        .filter("is_wanted")
        .drop("is_wanted")
    )


def with_timeline_halves(retained: DataFrame) -> DataFrame:
    """Flag the newer half of each author's posts, including the middle one, as ``is_newer``.

    Authors with a single post are dropped. ``retained`` must come from a limited timeline.
    """
    return (
        retained.selectExpr(
            "*",
            "count(*) OVER (PARTITION BY user_id) AS n_posts",
            "row_number() OVER (PARTITION BY user_id ORDER BY post_id DESC) AS place",
        )
        .filter("n_posts >= 2")
        .selectExpr(*retained.columns, "2 * place <= n_posts + 1 AS is_newer")
    )


def with_month_views(
    posts: DataFrame, months: Sequence[date], limit: int, max_posts: int = 0
) -> DataFrame:
    """Return the posts on their author's timeline at the end of any of the sorted ``months``.

    A post is on the timeline from month index ``first_view`` to ``last_view``, after which
    ``limit`` higher ids exist. Applying the limit per month first bounds the rows per author. The
    remaining rows, at most ``max_posts``, then go through ``repartition_by_author``.
    """
    first_view = (
        f"size(filter({date_array(months)}, m -> m < trunc(created_at, 'MONTH')))"
    )
    indexed = posts.withColumn("first_view", expr(first_view))
    eligible = indexed.filter(f"user_id IS NOT NULL AND first_view < {len(months)}")
    candidates = top_per_group(
        eligible, ["user_id", "first_view"], "post_id DESC", limit, "place"
    )
    window_spec = "PARTITION BY user_id ORDER BY post_id DESC ROWS UNBOUNDED PRECEDING"
    ranks = array(
        f"count_if(first_view <= {v}) OVER ({window_spec})" for v in range(len(months))
    )
    return (
        repartition_by_author(candidates, max_posts)
        .withColumn("places", expr(ranks))
        .selectExpr(
            *indexed.columns,
            f"size(filter(places, p -> p <= {limit:d})) - 1 AS last_view",
        )
        .filter("first_view <= last_view")
    )


def drop_reason_expr(posts_col: str) -> str:
    """Build the SQL expression for ``reason``: why an author gets no features, or null.

    Expects the output of two left joins: ``protected`` from the profiles, and ``posts_col``,
    any column that is null for authors without retained posts.
    """
    return f"""CASE
        WHEN protected IS NULL THEN 'unavailable'
        WHEN protected THEN 'protected'
        WHEN {posts_col} IS NULL THEN 'no_posts' END AS reason"""


def with_drop_reason(
    authors: DataFrame, profiles: DataFrame, retained: DataFrame
) -> DataFrame:
    """Add ``reason`` to a table of authors; it is null for those who have retained posts."""
    post_counts = retained.groupBy("user_id").agg(*named_columns(n_posts="count(*)"))
    return (
        authors.join(profiles.select("user_id", "protected"), "user_id", "left")
        .join(post_counts, "user_id", "left")
        .selectExpr(*authors.columns, drop_reason_expr("n_posts"))
    )


def timeline_funnel(
    posts: DataFrame, profiles: DataFrame, timeline: Timeline
) -> DataFrame:
    """Count, per public account, the posts removed by the cutoff, limit and repost filter."""
    archived_counts = posts.groupBy("user_id").agg(
        *named_columns(
            archived="count(*)", after_cutoff=f"count_if(NOT {timeline.within_cutoff})"
        )
    )
    selected_counts = (
        timeline.select(posts)
        .groupBy("user_id")
        .agg(
            *named_columns(
                reposts="count_if(is_repost)", retained="count_if(NOT is_repost)"
            )
        )
    )
    return (
        get_public_accounts(profiles)
        .join(archived_counts, "user_id", "left")
        .join(selected_counts, "user_id", "left")
        .fillna(0, ["archived", "after_cutoff", "reposts", "retained"])
        .selectExpr(
            "user_id",
            "archived",
            "after_cutoff",
            "archived - after_cutoff - reposts - retained AS over_limit",
            "reposts",
            "retained",
        )
    )


def _prune_old_posts(posts: DataFrame, sample: DataFrame, limit: int) -> DataFrame:
    """Drop posts older than their author's ``limit``-th newest post in ``sample``.

    They cannot be on a timeline, so the result stays exact. Only the sample's id columns are read.
    """
    ids = sample.select("user_id", "post_id")
    lower_bounds = materialize(
        top_per_group(ids, ["user_id"], "post_id DESC", limit, "place")
        .filter(f"place = {limit:d}")
        .selectExpr("user_id", "post_id AS floor_id")
    )
    joined = look_up(posts, lower_bounds, ["user_id"], "post_id", "left")
    return joined.filter("floor_id IS NULL OR post_id >= floor_id").selectExpr(
        *posts.columns
    )
