"""Feature extraction: from an archive of posts and profiles to one feature row per author."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quillprint.columns import FEATURES
from quillprint.errors import InputError
from quillprint.operators import timelines
from quillprint.operators.annotators import Annotator, RuleAnnotator
from quillprint.operators.entities import Gazetteer
from quillprint.operators.features import (
    author_features,
    compute_full_history_features,
    compute_post_features,
    round_features,
)
from quillprint.operators.lexicon import Lexicon
from quillprint.operators.records import (
    estimate_fetch_partitions,
    flatten_posts,
    flatten_profiles,
    get_latest_fetches,
)
from quillprint.operators.skew import (
    fits_broadcast,
    look_up,
    matching,
    narrowed,
    needs_repartition,
)
from quillprint.operators.timelines import DROP_REASONS, ROLLING, Timeline
from quillprint.session import materialize, materialize_with_metrics
from quillprint.sources.archive import Archive
from quillprint.sources.author_store import AuthorStore

log = logging.getLogger(__name__)

_EXTRACTED_COLUMNS = ("n_posts", "description", *FEATURES)


@dataclass(frozen=True)
class Cohort:
    """The result of feature extraction for one list of authors."""

    name: str
    usable: DataFrame
    dropped: DataFrame
    n_usable: int
    n_listed: int

    @classmethod
    def together(cls, cohorts: Sequence["Cohort"]) -> "Cohort":
        """Union several cohorts, recording each row's source cohort in a ``role`` column."""

        def union_field(field: str) -> DataFrame:
            dfs = (
                getattr(c, field).selectExpr(f"'{c.name}' AS role", "*")
                for c in cohorts
            )
            return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)

        return cls(
            " or ".join(cohort.name for cohort in cohorts),
            union_field("usable"),
            union_field("dropped"),
            sum(cohort.n_usable for cohort in cohorts),
            sum(cohort.n_listed for cohort in cohorts),
        )

    def required(self) -> DataFrame:
        """Return the usable authors with their features; raise ``InputError`` if there are none."""
        if not self.n_usable:
            raise InputError(
                f"None of the {self.n_listed} {self.name} authors is usable:"
                " their accounts are unavailable, protected or without original posts."
            )
        return self.usable


@dataclass(frozen=True)
class Corpus:
    """Flattened posts and profiles, one row per fetch, and the feature extraction settings.

    If the same posts are also in a ``store``, extraction reads only the requested authors' data
    from it. The same applies to profiles, if the store has them.
    """

    post_fetches: DataFrame
    profile_fetches: DataFrame
    annotator: Annotator
    timeline: Timeline = ROLLING
    store: AuthorStore | None = None

    @classmethod
    def from_archive(
        cls,
        archive: Archive,
        timeline: Timeline = ROLLING,
        annotator: Annotator | None = None,
        store_path: str | None = None,
    ) -> "Corpus":
        """Build a corpus from an archive, by default using the archive's lexicon and gazetteer.

        Without a lexicon every word is its own lemma and none is an adjective, and without a
        gazetteer no named entities are found. With a ``store_path``, posts are read from that
        store, as are profiles if it has any.
        """
        annotator = annotator or RuleAnnotator(
            Lexicon(archive.optional_table("lexicon")),
            Gazetteer(archive.optional_table("gazetteer")),
        )
        store = AuthorStore(archive.spark, store_path) if store_path else None
        posts = store.read() if store else flatten_posts(archive.table("posts"))
        if store and store.profiles.exists():
            return cls(posts, store.profiles.read(), annotator, timeline, store)
        return cls(
            posts,
            flatten_profiles(archive.table("profiles")),
            annotator,
            timeline,
            store,
        )

    def with_fetches(self, posts: DataFrame, profiles: DataFrame) -> "Corpus":
        """Return a corpus of the given flattened fetches with the same annotator and timeline."""
        return Corpus(posts, profiles, self.annotator, self.timeline)

    def with_deliveries(self, posts: DataFrame, profiles: DataFrame) -> "Corpus":
        """Return a corpus with the given flattened fetches appended."""
        return self.with_fetches(
            self.post_fetches.unionByName(posts, allowMissingColumns=True),
            self.profile_fetches.unionByName(profiles, allowMissingColumns=True),
        )

    @property
    def spark(self) -> SparkSession:
        """The session that the tables belong to."""
        return self.post_fetches.sparkSession

    @cached_property
    def posts(self) -> DataFrame:
        """The latest fetch of each post; repost text is null because no feature reads it."""
        n_partitions = estimate_fetch_partitions(
            self.post_fetches, "post_id", self.n_fetches
        )
        return timelines.get_latest_posts(self.post_fetches, portions=n_partitions)

    @cached_property
    def profiles(self) -> DataFrame:
        """The latest profile fetch of each account."""
        return get_latest_fetches(self.profile_fetches, "user_id")

    @cached_property
    def n_fetches(self) -> int:
        """The number of post fetches, an upper bound on the size of any selection of posts."""
        return self.post_fetches.count()

    def public_profiles(self, authors: DataFrame | None = None) -> DataFrame:
        """Materialize and return the unprotected profiles of ``authors``, or of all accounts."""
        profiles = (
            self.profiles if authors is None else self._profiles_of(authors, matching)
        )
        return materialize(profiles.filter("NOT protected"))

    def retained_posts(self, authors: DataFrame | None = None) -> DataFrame:
        """Return the posts used for features, for ``authors`` or for all public accounts."""
        if authors is None and self.timeline.limit is not None and self.store is None:
            accounts = timelines.get_public_accounts(self.profiles)
            posts = self._candidates(self.posts, self.n_fetches)
            return timelines.retained_posts(posts, accounts, self.timeline)
        return self._timelines_of(
            self.public_profiles(authors), is_everyone=authors is None
        )

    def features(self, authors: DataFrame | None = None) -> DataFrame:
        """Return ``user_id``, ``n_posts``, ``description`` and 22 features per usable author."""
        profiles = self.public_profiles(authors)
        return author_features(
            self._post_features(profiles, is_everyone=authors is None), profiles
        )

    def extract(self, **rosters: DataFrame) -> list[Cohort]:
        """Extract features for several tables of distinct authors in one pass over the archive.

        Returns one cohort per keyword argument, in order, and logs dropped author counts by reason.
        """
        tagged = (
            table.withColumn("cohort", lit(name)) for name, table in rosters.items()
        )
        all_authors = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged
        )
        all_authors = materialize(all_authors)
        profiles = self._profiles_of(all_authors, narrowed)
        accounts = materialize(all_authors.join(profiles, "user_id", "left"))
        post_features = self._post_features(accounts.filter("NOT protected"))
        extracted = accounts.join(post_features, "user_id", "left").selectExpr(
            *all_authors.columns,
            *_EXTRACTED_COLUMNS,
            timelines.drop_reason_expr("n_posts"),
        )
        metric_exprs = {
            f"{name}_{status}": f"count_if(cohort = '{name}' AND nvl(reason, 'usable') = '{status}')"
            for name in rosters
            for status in ("usable", *DROP_REASONS)
        }
        extracted, metrics = materialize_with_metrics(
            round_features(extracted), **metric_exprs
        )

        def build_cohort(name: str) -> Cohort:
            drop_counts = {
                reason: metrics[f"{name}_{reason}"] for reason in DROP_REASONS
            }
            n_usable = metrics[f"{name}_usable"]
            n_listed = n_usable + sum(drop_counts.values())
            log.info(
                "%d of %d %s authors remain; dropped: %s.",
                n_usable,
                n_listed,
                name,
                drop_counts,
            )
            cohort_df = extracted.filter(f"cohort = '{name}'")
            roster_cols = rosters[name].columns
            usable = cohort_df.filter("reason IS NULL").selectExpr(
                *roster_cols, *_EXTRACTED_COLUMNS
            )
            dropped = cohort_df.filter("reason IS NOT NULL").selectExpr(
                *roster_cols, "reason"
            )
            return Cohort(name, usable, dropped, n_usable, n_listed)

        return [build_cohort(name) for name in rosters]

    def _profiles_of(
        self, authors: DataFrame, semi_join: Callable[..., DataFrame]
    ) -> DataFrame:
        if self.store and self.store.profiles.exists():
            return self.store.profiles.look_up(authors)
        return get_latest_fetches(
            semi_join(self.profile_fetches, authors, "user_id"), "user_id"
        )

    def _post_features(
        self, accounts: DataFrame, is_everyone: bool = False
    ) -> DataFrame:
        posts = self._timelines_of(accounts, is_everyone)
        if self.timeline.limit is None:
            return compute_full_history_features(
                posts, self.annotator, self.post_fetches.select("user_id")
            )
        return compute_post_features(posts, self.annotator)

    def _timelines_of(self, accounts: DataFrame, is_everyone: bool) -> DataFrame:
        """Return the accounts' posts, selecting limited timelines in partitions of bounded size."""
        ids = accounts.select("user_id")
        if self.store is not None:
            return self._stored_timelines(ids)
        can_broadcast = fits_broadcast(ids)
        fetches = self.post_fetches.filter(self.timeline.within_cutoff)
        max_fetches = self.n_fetches if is_everyone else self._most_fetches(ids)
        n_partitions = estimate_fetch_partitions(fetches, "post_id", max_fetches)
        if not is_everyone:
            fetches = timelines.prefilter_fetches_by_author(fetches, ids, can_broadcast)
        latest = timelines.get_latest_posts(
            fetches, ids if can_broadcast else None, n_partitions
        )
        posts = self._candidates(latest, max_fetches)
        if can_broadcast:
            return self.timeline.originals(posts)
        if self.timeline.limit is not None:
            return timelines.retained_posts(posts, ids.distinct(), self.timeline)
        return look_up(
            self.timeline.originals(posts), ids, ["user_id"], "post_id", "left_semi"
        )

    def _stored_timelines(self, ids: DataFrame) -> DataFrame:
        posts = self.store.timelines(ids, self.timeline)
        if self.timeline.limit is None:
            return posts
        max_posts = ids.count() * self.timeline.limit
        if max_posts <= timelines.POSTS_PER_TASK:
            return posts
        return timelines.repartition_by_author(posts, min(max_posts, self.n_fetches))

    def _candidates(self, posts: DataFrame, max_posts: int) -> DataFrame:
        return timelines.prepare_timeline_candidates(
            posts, self.post_fetches, self.timeline, max_posts
        )

    def _most_fetches(self, ids: DataFrame) -> int:
        """Return an upper bound on the authors' fetches; count them if they may be a small share."""
        if not needs_repartition(
            self.post_fetches, self.n_fetches / timelines.POSTS_PER_TASK
        ):
            return self.n_fetches
        if (
            self.timeline.limit is not None
            and ids.count() * self.timeline.limit >= self.n_fetches
        ):
            return self.n_fetches
        return narrowed(self.post_fetches, ids, "user_id").count()
