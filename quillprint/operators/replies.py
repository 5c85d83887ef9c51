"""Reply graph operators: per-author reply counts and thread reconstruction.

A single post may receive a large share of all replies. To handle this skew, every join on a parent
is broadcast, salted, or has freshly shuffled inputs on both sides so that adaptive query execution
(AQE) can split the skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from quillprint.functions import named_columns
from quillprint.operators.skew import (
    look_up,
    row_count_fits_broadcast,
    salted_join,
    with_group_size,
)
from quillprint.session import materialize

# Broadcast joins need no shuffle, so one iteration can chain several pointer jumps.
_BROADCAST_JUMPS = 7


def replies_received(posts: DataFrame, retained_posts: DataFrame) -> DataFrame:
    """Count direct replies in ``posts`` to ``retained_posts`` per author, excluding self-replies."""
    parent_posts = materialize(
        retained_posts.selectExpr("post_id AS parent_id", "user_id")
    )
    reply_counts = (
        posts.filter("parent_id IS NOT NULL")
        .groupBy("parent_id", *named_columns(replier="user_id"))
        .count()
        .join(parent_posts, "parent_id")
        .filter("NOT replier <=> user_id")
        .groupBy("user_id")
        .agg(*named_columns(replies="sum(count)", repliers="count(DISTINCT replier)"))
    )
    return (
        parent_posts.groupBy("user_id")
        .agg(*named_columns(n_posts="count(*)"))
        .join(reply_counts, "user_id", "left")
        .fillna(0, ["replies", "repliers"])
        .selectExpr("*", "replies / n_posts AS reply_rate")
    )


def reply_threads(posts: DataFrame) -> DataFrame:
    """Return each post's ``root_id``, its ``depth`` below that root, and the ``thread_size``.

    A parent link is followed only if the parent is in ``posts`` and older, which rules out cycles.
    """
    parent_links = materialize(
        posts.selectExpr(
            "post_id", "if(parent_id < post_id, parent_id, NULL) AS ancestor"
        )
    )
    existing_ids = parent_links.selectExpr("post_id AS ancestor")
    edges = look_up(
        parent_links.dropna(), existing_ids, ["ancestor"], "post_id", "left_semi"
    )
    with_roots = materialize(
        parent_links.select("post_id")
        .join(_resolve_thread_roots(edges), "post_id", "left")
        .select(
            "post_id",
            *named_columns(root_id="nvl(ancestor, post_id)", depth="nvl(depth, 0)")
        )
    )
    return with_group_size(with_roots, "root_id", "post_id", "thread_size").select(
        *with_roots.columns, "thread_size"
    )


def _resolve_thread_roots(edges: DataFrame) -> DataFrame:
    """Resolve each reply's ``ancestor`` to its thread root using pointer jumping.

    Each iteration at least doubles the distance a pointer spans, so a thread of depth d takes about
    log2(d) iterations. Only unresolved replies are materialized again.
    """
    pending = materialize(
        edges.select("post_id", "ancestor", *named_columns(depth="1", at_root="false"))
    )
    resolved = pending.limit(0)
    can_broadcast = row_count_fits_broadcast(pending, pending.count())
    while not pending.isEmpty():
        pointers = resolved.union(pending).toDF(
            "ancestor", "next_ancestor", "steps", "ends_at_root"
        )
        if can_broadcast:
            for _ in range(_BROADCAST_JUMPS):
                pending = _advance_ancestor_pointers(
                    pending.join(broadcast(pointers), "ancestor", "left")
                )
        else:
            pending = _advance_ancestor_pointers(
                salted_join(pending, pointers, ["ancestor"], "post_id", "left")
            )
        state = materialize(pending)
        resolved = resolved.union(state.filter("at_root"))
        pending = state.filter("NOT at_root")
    return resolved


def _advance_ancestor_pointers(joined: DataFrame) -> DataFrame:
    """Replace each ``ancestor`` with its own ancestor; one that has none is a root."""
    return joined.selectExpr(
        "post_id",
        "nvl(next_ancestor, ancestor) AS ancestor",
        "depth + nvl(steps, 0) AS depth",
        "nvl(ends_at_root, true) AS at_root",
    )
