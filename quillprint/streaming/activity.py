"""Daily activity per personality type."""

from pyspark.sql import DataFrame

from quillprint.functions import named_columns
from quillprint.operators.records import flatten_posts
from quillprint.operators.skew import broadcast_if_small
from quillprint.session import materialize
from quillprint.streaming.job import StreamJob

_FACT_COLUMNS = ("post_date", "mbti", "post_id", "user_id", "is_reply", "is_repost")


class TypeActivityStream(StreamJob):
    """Maintains exact distinct counts of posts, replies, reposts and authors per day and label.

    ``labels`` has one ``(user_id, mbti)`` row per author to include. Deduplicated facts are stored
    sorted by date, and each batch reads and re-aggregates only the affected days.
    """

    def __init__(self, labels: DataFrame, folder: str):
        super().__init__(labels.sparkSession, folder, ["post_date", "mbti"])
        self._labels = broadcast_if_small(materialize(labels))
        self._facts = self.side_table("facts", _FACT_COLUMNS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Flatten the fetched posts and select the columns needed for the counts."""
        return flatten_posts(stream_df).selectExpr(
            "date(created_at) AS post_date",
            "post_id",
            "user_id",
            "is_reply",
            "is_repost",
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert the batch's facts and recompute the counts for the affected days."""
        facts_df = materialize(
            batch_df.join(self._labels, "user_id").select(*_FACT_COLUMNS).distinct()
        )
        date_literals = [
            f"DATE '{day}'"
            for (day,) in facts_df.select("post_date").distinct().collect()
        ]
        self._facts.upsert(facts_df.sortWithinPartitions("post_date"))
        self.table.upsert(
            self._facts.read()
            .filter(f"post_date IN ({', '.join(date_literals) or 'NULL'})")
            .groupBy("post_date", "mbti")
            .agg(
                *named_columns(
                    n_posts="count(DISTINCT post_id)",
                    replies="count(DISTINCT post_id) FILTER (WHERE is_reply)",
                    reposts="count(DISTINCT post_id) FILTER (WHERE is_repost)",
                    authors="count(DISTINCT user_id)",
                )
            )
        )
