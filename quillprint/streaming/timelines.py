"""Features and predictions over each public author's rolling timeline."""

from abc import abstractmethod

from pyspark.sql import DataFrame

from quillprint.errors import InputError
from quillprint.functions import named_columns
from quillprint.operators import centroids
from quillprint.operators.features import (
    author_features,
    engagement_features,
    compute_post_features,
)
from quillprint.operators.records import flatten_posts
from quillprint.operators.skew import matching, anti_join
from quillprint.operators.timelines import repartition_by_author
from quillprint.plans.corpus import Corpus
from quillprint.plans.ingestion import overwrite_with_latest, filter_newer_fetches
from quillprint.session import materialize
from quillprint.streaming.job import StreamJob


class TimelineStream(StreamJob):
    """Recomputes the output rows of only the authors affected by each batch of raw posts.

    The corpus supplies the profiles, the annotator and the timeline rule. Each batch operates on the
    stored timelines, which hold at most ``limit`` posts per author. The full posts table is used to
    detect new or updated fetches. It is queried by author only when a later fetch changes a post's
    author, so that the previous author's timeline can be backfilled with an older post.
    """

    def __init__(self, corpus: Corpus, folder: str):
        if corpus.timeline.limit is None:
            raise InputError("A rolling timeline needs a limit.")
        super().__init__(corpus.spark, folder, ["user_id"])
        self.corpus = corpus
        self.profiles = corpus.public_profiles()
        self._posts = self.side_table("posts", ["post_id"])
        self._timelines = self.side_table("timelines", ["user_id"])

    @abstractmethod
    def measure(self, retained_posts_df: DataFrame) -> DataFrame:
        """Compute one output row, including ``n_posts``, per author of the retained posts."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Flatten the fetched posts and drop unused columns."""
        return flatten_posts(stream_df).drop("parent_id", "created_at", "is_malformed")

    def apply(self, batch_df: DataFrame) -> None:
        """Bulk-load the first batch and apply later batches incrementally."""
        if not self.table.exists():
            overwrite_with_latest(self._posts, batch_df)
            self.table.replace(
                self._rows(self.corpus.timeline.select(self._posts.read()))
            )
            return
        if not self._timelines.exists():
            timelines_df = _collect_timelines(
                self.corpus.timeline.select(self._posts.read())
            )
            self._timelines.replace(timelines_df, in_key_order=True)
        self._update(filter_newer_fetches(self._posts, batch_df))

    def _update(self, changes_df: DataFrame) -> None:
        incoming_df = changes_df.drop("former")
        authors_df = changes_df.selectExpr(
            "explode(array(user_id, former.user_id)) AS user_id"
        )
        affected_authors_df = materialize(authors_df.dropna().distinct())
        unchanged_df = anti_join(
            self._held_posts(affected_authors_df, changes_df), incoming_df, "post_id"
        )
        timeline_posts_df = materialize(
            self.corpus.timeline.select(unchanged_df.unionByName(incoming_df))
        )
        results_df = affected_authors_df.join(
            self._rows(timeline_posts_df), "user_id", "left"
        )
        self.table.upsert(results_df.selectExpr("*", "n_posts IS NULL AS is_deleted"))
        timelines_df = affected_authors_df.join(
            _collect_timelines(timeline_posts_df), "user_id", "left"
        )
        self._timelines.upsert(
            timelines_df.selectExpr("*", "posts IS NULL AS is_deleted")
        )
        # Write the posts last so that a replayed batch sees the same changes and previous authors.
        self._posts.upsert(incoming_df)

    def _held_posts(
        self, affected_authors_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        """Return the stored posts that are candidates for the affected authors' new timelines."""
        stored_posts_df = self._timelines.look_up(affected_authors_df).selectExpr(
            "inline(posts)"
        )
        author_changed = "former.user_id IS NOT NULL AND NOT former.user_id <=> user_id"
        previous_authors_df = changes_df.filter(author_changed).select("former.user_id")
        if previous_authors_df.isEmpty():
            return stored_posts_df
        history_df = matching(self._posts.read(), previous_authors_df, "user_id")
        return anti_join(stored_posts_df, previous_authors_df, "user_id").unionByName(
            history_df
        )

    def _rows(self, timeline_posts_df: DataFrame) -> DataFrame:
        original_posts_df = timeline_posts_df.filter("NOT is_repost")
        return self.measure(
            original_posts_df.join(self.profiles.select("user_id"), "user_id")
        )


class EngagementStream(TimelineStream):
    """Keeps the seven engagement features up to date."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Flatten the fetched posts and drop the text, which is not needed."""
        return super().prepare(stream_df).drop("text")

    def measure(self, retained_posts_df: DataFrame) -> DataFrame:
        """Average the post metadata per author."""
        return engagement_features(retained_posts_df)


class PredictionStream(TimelineStream):
    """Keeps each author's predicted type up to date; the model is validated before the job starts."""

    def __init__(self, corpus: Corpus, model: DataFrame, folder: str):
        self._centroids = centroids.model_to_centroids(model)
        super().__init__(corpus, folder)

    def measure(self, retained_posts_df: DataFrame) -> DataFrame:
        """Extract all features and assign each author to the nearest centroid."""
        features_df = author_features(
            compute_post_features(retained_posts_df, self.corpus.annotator),
            self.profiles,
        )
        return centroids.assign(features_df, self._centroids, "n_posts")

    def _rows(self, timeline_posts_df: DataFrame) -> DataFrame:
        if self.corpus.timeline.limit is not None:
            timeline_posts_df = repartition_by_author(
                timeline_posts_df, timeline_posts_df.count()
            )
        return super()._rows(timeline_posts_df)


def _collect_timelines(timeline_posts_df: DataFrame) -> DataFrame:
    """Return one row per author, with their timeline collected into the ``posts`` array."""
    fields = ", ".join(sorted(set(timeline_posts_df.columns) - {"recency"}))
    return timeline_posts_df.groupBy("user_id").agg(
        *named_columns(posts=f"collect_list(struct({fields}))")
    )
