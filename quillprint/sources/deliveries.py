"""Read and parse raw JSON Lines deliveries as ``(line_id, fetched_at, line)`` tables.

A line is valid if it is a single complete JSON object with an integer ``id``. In a valid line, a
field with the wrong JSON type is treated as missing and does not affect the other fields.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quillprint.errors import must_exist
from quillprint.functions import named_columns
from quillprint.functions.strict_json import as_string, parse_object
from quillprint.operators.records import flatten_posts, flatten_profiles
from quillprint.operators.skew import broadcast_if_small, repartition_small_input
from quillprint.session import materialize
from quillprint.sources.archive import LINES_SCHEMA

LINE_KEY = ("line_id", "fetched_at")

_POST_SCHEMA = """
    id bigint, user struct<id: bigint>, created_at string, text variant,
    entities struct<hashtags: array<string>, user_mentions: array<string>,
                    urls: array<string>, media: array<string>>,
    favorite_count bigint, retweet_count bigint, in_reply_to_status_id bigint,
    retweeted_status struct<id: bigint>"""
_PROFILE_SCHEMA = """
    id bigint, description variant, followers_count bigint, friends_count bigint,
    verified boolean, url variant, protected boolean"""


@dataclass(frozen=True)
class Delivery:
    """A parsed delivery, split into flattened records and unmodified rejected lines."""

    records: DataFrame
    rejected: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a delivery's raw lines from a Parquet table with that schema or from JSON Lines files.

    For JSON Lines, ``fetched_at`` is the file's modification time. Line ids increase sequentially
    from a hash of the file path, so they are stable regardless of how Spark splits the file.
    """
    with must_exist(path):
        if path.rstrip("/").endswith(".parquet"):
            return repartition_small_input(
                spark.read.schema(LINES_SCHEMA).parquet(path)
            )
        raw_df = spark.read.text(path)
    modified_at = "CAST(_metadata.file_modification_time AS timestamp_ntz)"
    lines = materialize(
        raw_df.selectExpr(
            "shiftrightunsigned(xxhash64(_metadata.file_path), 2) AS file",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS counter",
            "value AS line",
            f"convert_timezone('UTC', {modified_at}) AS fetched_at",
        )
    )
    preceding_count = "sum(n) OVER (PARTITION BY file ORDER BY block) - n"
    offsets = (
        lines.groupBy("file", "block")
        .agg(*named_columns(n="count(*)", first="min(counter)"))
        .selectExpr("file", "block", f"file + {preceding_count} - first AS shift")
    )
    return lines.join(
        broadcast_if_small(materialize(offsets)), ["file", "block"]
    ).selectExpr("counter + shift AS line_id", "line", "fetched_at")


def parse_post_lines(lines: DataFrame) -> Delivery:
    """Parse post records, taking the author from ``user.id``."""
    return _parse_lines(
        lines,
        _POST_SCHEMA,
        flatten_posts,
        user_id="user.id",
        text=as_string("text"),
        created_at="try_cast(created_at AS timestamp_ntz)",
    )


def parse_profile_lines(lines: DataFrame) -> Delivery:
    """Parse account profile records."""
    string_columns = {name: as_string(name) for name in ("description", "url")}
    return _parse_lines(lines, _PROFILE_SCHEMA, flatten_profiles, **string_columns)


def _parse_lines(
    lines: DataFrame,
    schema: str,
    flatten: Callable[[DataFrame], DataFrame],
    **columns: str,
) -> Delivery:
    # Materialize so that both outputs share a single parse of each line.
    parsed = materialize(
        lines.selectExpr("*", f"{parse_object('line', schema)} AS record")
        .selectExpr(*LINE_KEY, "if(record.id IS NULL, line, NULL) AS line", "record.*")
        .withColumns({name: expr(sql) for name, sql in columns.items()})
    )
    return Delivery(
        records=flatten(parsed.filter("id IS NOT NULL")),
        rejected=parsed.filter("id IS NULL").select(*LINE_KEY, "line"),
    )
