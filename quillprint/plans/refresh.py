"""Incremental refresh of stored feature and prediction tables."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from quillprint.columns import AUTHOR_COLUMNS
from quillprint.operators import centroids
from quillprint.operators.skew import matching
from quillprint.plans.corpus import Corpus
from quillprint.plans.ingestion import filter_newer_fetches
from quillprint.session import materialize
from quillprint.sources.deliveries import parse_post_lines, parse_profile_lines
from quillprint.sources.outputs import write_tables
from quillprint.sources.tables import KeyedTable


@dataclass(frozen=True)
class Refresh:
    """An incremental update of a corpus's ``authors`` from new flattened ``posts`` and ``profiles``.

    Features are recomputed only for authors affected by the deliveries, and only changed rows are
    written. The resulting table matches a full rebuild, so the refresh is idempotent.
    ``corpus`` is the state the stored tables were built from, including earlier deliveries.
    If it has a store, the deliveries are merged into it and only the affected buckets are read.
    """

    corpus: Corpus
    authors: DataFrame
    posts: DataFrame
    profiles: DataFrame

    @classmethod
    def from_lines(
        cls,
        corpus: Corpus,
        authors: DataFrame,
        post_lines: DataFrame,
        profile_lines: DataFrame,
        quarantine_path: str,
    ) -> "Refresh":
        """Build a refresh from raw deliveries, writing rejected lines to ``quarantine_path``."""
        posts = parse_post_lines(post_lines)
        profiles = parse_profile_lines(profile_lines)
        write_tables(
            quarantine_path, post_lines=posts.rejected, profile_lines=profiles.rejected
        )
        return cls(corpus, authors, posts.records, profiles.records)

    @cached_property
    def touched(self) -> DataFrame:
        """Authors with a new profile lookup, plus the current and previous authors of delivered posts."""
        posts = self.posts.filter(self.corpus.timeline.within_cutoff)
        store = self.corpus.store
        existing_posts = store.versions(posts) if store else self.corpus.post_fetches
        previous_versions = matching(existing_posts, posts, "post_id")
        user_ids = posts.select("user_id").union(previous_versions.select("user_id"))
        user_ids = user_ids.union(self.profiles.select("user_id")).distinct()
        return materialize(user_ids.join(self.authors, "user_id").select("user_id"))

    def update_features(self, table: KeyedTable) -> DataFrame:
        """Update a stored feature table and return the changes (see ``find_changed_rows``)."""
        return self._apply(table, self._features().selectExpr(*AUTHOR_COLUMNS))

    def update_predictions(self, table: KeyedTable, model: DataFrame) -> DataFrame:
        """Update a stored prediction table and return the changes (see ``find_changed_rows``)."""
        return self._apply(table, centroids.predict(self._features(), model))

    def _features(self) -> DataFrame:
        updated_corpus = self.corpus.with_deliveries(self.posts, self.profiles)
        if store := self.corpus.store:
            store.merge(self.posts)
            if store.profiles.exists():
                store.profiles.upsert(
                    filter_newer_fetches(store.profiles, self.profiles).drop("former")
                )
            updated_corpus = replace(updated_corpus, store=store)
        return updated_corpus.features(self.touched)

    def _apply(self, table: KeyedTable, recomputed: DataFrame) -> DataFrame:
        changes = materialize(
            find_changed_rows(
                matching(table.read(), self.touched, "user_id"), recomputed
            )
        )
        table.upsert(
            changes.selectExpr(*recomputed.columns, "outcome = 'deleted' AS is_deleted")
        )
        return changes


def find_changed_rows(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the authors whose rows differ, with their recomputed values and an ``outcome``.

    The outcome is ``inserted``, ``updated`` or ``deleted``; values are null for deleted authors.
    """
    value_columns = ", ".join(name for name in recomputed.columns if name != "user_id")
    outcome_expr = "if(old IS NULL, 'inserted', if(new IS NULL, 'deleted', 'updated'))"
    return (
        stored.selectExpr("user_id", f"struct({value_columns}) AS old")
        .join(
            recomputed.selectExpr("user_id", f"struct({value_columns}) AS new"),
            "user_id",
            "full",
        )
        .filter("NOT old <=> new")
        .selectExpr("user_id", f"{outcome_expr} AS outcome", "new.*")
    )
