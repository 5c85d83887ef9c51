"""Streaming jobs that process incoming rosters."""

from pyspark.sql import DataFrame

from quillprint.functions import named_columns
from quillprint.operators import centroids
from quillprint.operators.skew import matching
from quillprint.operators.timelines import drop_reason_expr
from quillprint.plans.corpus import Corpus
from quillprint.session import materialize
from quillprint.sources.models import write_model
from quillprint.sources.rosters import (
    get_rejected_files,
    explode_roster_entries,
    validate_roster_files,
)
from quillprint.streaming.job import StreamJob


class RosterFileStream(StreamJob):
    """Writes a prediction or drop reason per author for each incoming ``(file_name, content)`` row.

    All accounts are scored once when the job is created, so batches never read the posts.
    """

    def __init__(self, corpus: Corpus, model: DataFrame, folder: str):
        super().__init__(corpus.spark, folder, ["file_name", "user_id"])
        self.quarantine = self.side_table("quarantine", ["file_name"])
        predictions_df = centroids.predict(corpus.features(), model)
        accounts_df = corpus.profiles.select("user_id", "protected")
        self._accounts = materialize(
            accounts_df.join(predictions_df, "user_id", "left")
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert the results for accepted files and quarantine rejected files."""
        parsed_df = validate_roster_files(batch_df.select("file_name", "content"))
        self.quarantine.upsert(get_rejected_files(parsed_df))
        entries_df = explode_roster_entries(parsed_df).select("file_name", "user_id")
        matched_accounts_df = matching(self._accounts, entries_df, "user_id")
        self.table.upsert(
            entries_df.distinct()
            .join(matched_accounts_df, "user_id", "left")
            .selectExpr(
                "file_name",
                "user_id",
                "prediction",
                "error",
                drop_reason_expr("prediction"),
            )
        )


class ModelStream(StreamJob):
    """Incrementally updates the model from ``(user_id, mbti)`` rows and publishes it as TSV.

    Each author is counted once and is permanently removed if a conflicting label arrives.
    Features for all accounts are extracted once when the job is created.
    """

    def __init__(self, corpus: Corpus, folder: str, model_path: str):
        super().__init__(corpus.spark, folder, ["mbti"])
        self._model_path = model_path
        self._members = self.side_table("members", ["user_id"])
        self._sums = self.side_table("sums", ["label"])
        self._points = materialize(
            centroids.assemble_vectors(corpus.features(), "user_id")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Track each author's min and max label in Spark's state store to detect conflicts."""
        return (
            stream_df.filter("user_id IS NOT NULL AND mbti IS NOT NULL")
            .groupBy("user_id")
            .agg(*named_columns(mbti="min(mbti)", is_deleted="min(mbti) != max(mbti)"))
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Add new authors' vectors to the exact per-label sums and subtract those of removed authors."""
        labels_df = materialize(batch_df)
        if not self._members.exists():
            self._members.replace(labels_df.select("user_id", "mbti").limit(0))
        existing_df = self._members.look_up(labels_df).withColumnRenamed(
            "mbti", "former"
        )
        changes_df = materialize(
            matching(self._points, labels_df, "user_id")
            .join(labels_df.join(existing_df, "user_id", "left"), "user_id")
            .filter("is_deleted = (former IS NOT NULL)")
            .selectExpr(
                "user_id", "coalesce(former, mbti) AS mbti", "is_deleted", "vector"
            )
        )
        self._add_once(changes_df, self._members.version())
        self._members.upsert(changes_df.drop("vector"))
        sums_df = self._sums.read().filter("authors > 0")
        self.table.replace(
            centroids.means_to_model(centroids.with_mean_vectors(sums_df))
        )
        write_model(self.table.read().drop("authors"), self._model_path)

    def _add_once(self, changes_df: DataFrame, members_version: int) -> None:
        """Update the sums idempotently, recording the members table version to detect replays."""
        partial_sums = [
            centroids.sum_vectors_by_label(changes_df.filter("NOT is_deleted")),
            centroids.sum_vectors_by_label(changes_df.filter("is_deleted")).selectExpr(
                "label",
                "-authors AS authors",
                "transform(sums, summed -> -summed) AS sums",
            ),
        ]
        if self._sums.exists():
            if (
                not self._sums.read()
                .filter(f"moved_from = {members_version}")
                .isEmpty()
            ):
                return
            partial_sums.append(self._sums.read().drop("moved_from"))
        self._sums.replace(
            centroids.merge_label_sums(partial_sums).selectExpr(
                "*", f"{members_version} AS moved_from"
            )
        )
