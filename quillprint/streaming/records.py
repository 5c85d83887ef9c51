"""Streaming ingestion into the flattened post and profile tables."""

from pyspark.sql import DataFrame, SparkSession

from quillprint.columns import PROFILE_COLUMNS
from quillprint.functions import named_columns
from quillprint.operators.records import flatten_profiles
from quillprint.operators.skew import first_per_group, matching
from quillprint.plans.ingestion import merge_delivery
from quillprint.session import materialize
from quillprint.sources.deliveries import LINE_KEY, parse_post_lines
from quillprint.streaming.job import StreamJob


class PostLineStream(StreamJob):
    """Keeps the latest fetch of each post from raw lines; invalid lines go to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, ["post_id"])
        self.quarantine = self.side_table("quarantine", LINE_KEY)

    def apply(self, batch_df: DataFrame) -> None:
        """Parse the batch and merge it into the table as a regular delivery."""
        merge_delivery(self.table, parse_post_lines(batch_df), self.quarantine)


class ProfileStream(StreamJob):
    """Tracks each account's latest profile, ``lookups`` count and whether it was ever protected."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, ["user_id"])
        self._lookups = self.side_table("lookups", ["user_id", "fetched_at"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Flatten each profile lookup."""
        return flatten_profiles(stream_df)

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert the batch's deduplicated lookups and re-aggregate the affected accounts."""
        # Unlike a streaming dropDuplicates, this removes duplicates before the shuffle.
        deduplicated_df = materialize(
            first_per_group(batch_df, self._lookups.keys, "fetched_at")
        )
        self._lookups.upsert(deduplicated_df)
        self.table.upsert(
            matching(self._lookups.read(), deduplicated_df, "user_id")
            .groupBy("user_id")
            .agg(
                *named_columns(
                    latest=f"max_by(struct({', '.join(PROFILE_COLUMNS)}), fetched_at)",
                    lookups="count(*)",
                    ever_protected="bool_or(protected)",
                )
            )
            .select("latest.*", "lookups", "ever_protected")
        )
