"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quillprint.sources.tables import KeyedTable


class StreamJob(ABC):
    """Writes a stream to ``table``, storing the checkpoint and all tables under ``folder``.

    Spark replays an unfinished batch after a restart. ``apply`` is idempotent, so a job restarted
    on the same folder neither loses nor duplicates input.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]):
        self.spark = spark
        self.folder = folder
        self.table = self.side_table("current", keys)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Update the stored tables with one micro-batch of the prepared stream."""

    def start(
        self, stream_df: DataFrame, interval: str | None = "1 minute"
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``; if None, process the available data and stop."""
        trigger_options = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, _: self.apply(batch_df))
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the updated table."""
        self.start(stream_df, interval=None).awaitTermination()
        return self.table.read()

    def side_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return an auxiliary table stored under the job's folder."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", keys)
