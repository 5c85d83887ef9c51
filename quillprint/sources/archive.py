"""Schemas and readers for the Parquet tables in an archive directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quillprint.errors import must_exist
from quillprint.session import create_local_table
from quillprint.sources.filesystem import FileSystem

LINES_SCHEMA = "line_id bigint, line string, fetched_at timestamp_ntz"

SCHEMAS = {
    "posts": """
        id bigint, user_id bigint, created_at timestamp_ntz, text string,
        entities struct<hashtags: array<string>, user_mentions: array<string>,
                        urls: array<string>, media: array<string>>,
        favorite_count bigint, retweet_count bigint, in_reply_to_status_id bigint,
        retweeted_status struct<id: bigint>, fetched_at timestamp_ntz""",
    "profiles": """
        id bigint, description string, followers_count bigint, friends_count bigint,
        verified boolean, url string, protected boolean, fetched_at timestamp_ntz""",
    "roster": "user_id bigint, mbti string, roster_name string",
    "roster_files": "file_name string, roster_name string, content string",
    "model_files": "file_name string, content string",
    "post_lines": LINES_SCHEMA,
    "profile_lines": LINES_SCHEMA,
    "tagged_posts": """
        text_id bigint, user_id bigint, subset_name string, text string,
        tokens array<struct<form: string, lemma: string, pos: string, ent: string,
                            sent_start: boolean>>""",
    "lexicon": "form string, lemma string, pos string",
    "gazetteer": "entry_id bigint, phrase array<string>",
    "search_terms": "term string",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


@dataclass(frozen=True)
class Archive:
    """A directory with a ``<name>.parquet`` file or subdirectory for each table in ``SCHEMAS``."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        """Read a table with its declared schema."""
        with must_exist(self.path(table_name)):
            return self.spark.read.schema(SCHEMAS[table_name]).parquet(
                self.path(table_name)
            )

    def optional_table(self, table_name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist."""
        if FileSystem(self.spark, self.folder).exists(self.path(table_name)):
            return self.table(table_name)
        return empty_table(self.spark, table_name)

    def stream(
        self, table_name: str, max_bytes_per_trigger: int = 8 * 2**30
    ) -> DataFrame:
        """Stream a table's existing and new files in size-limited micro-batches."""
        # Use a glob so the path can match a single file; a plain path must be a directory.
        path_glob = f"{self.folder}/{{{table_name}}}.parquet"
        reader = self.spark.readStream.schema(SCHEMAS[table_name])
        return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(
            path_glob
        )


def empty_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Create an empty DataFrame with the table's schema from ``SCHEMAS``."""
    return create_local_table(spark, [], SCHEMAS[table_name])
