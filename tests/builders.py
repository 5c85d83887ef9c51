"""Builders for small test tables. All ids, names and texts in the tests are synthetic."""

import json
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quillprint.columns import FEATURES
from quillprint.sources.archive import SCHEMAS


def timestamp_at(hours):
    return datetime(2020, 1, 1) + timedelta(hours=hours)


def post(post_id, user_id, text="Hallo", fetched=0, repost=False, **fields):
    entities = {"hashtags": [], "user_mentions": [], "urls": [], "media": None}
    entities |= {name: fields.pop(name) for name in entities if name in fields}
    return {
        "id": post_id,
        "user_id": user_id,
        "created_at": timestamp_at(0),
        "text": text,
        "entities": entities,
        "favorite_count": 0,
        "retweet_count": 0,
        "in_reply_to_status_id": None,
        "retweeted_status": {"id": 1} if repost else None,
        "fetched_at": timestamp_at(fetched),
    } | fields


def profile(user_id, fetched=0, **fields):
    return {
        "id": user_id,
        "description": "",
        "followers_count": 10,
        "friends_count": 10,
        "verified": False,
        "url": None,
        "protected": False,
        "fetched_at": timestamp_at(fetched),
    } | fields


def line(line_id, content, fetched=0):
    text = json.dumps(content) if isinstance(content, dict) else content
    return {"line_id": line_id, "line": text, "fetched_at": timestamp_at(fetched)}


def roster_json(*entries):
    records = [{"user_id": user_id, "mbti": mbti} for user_id, mbti in entries]
    return json.dumps(dict(enumerate(records)))


def model_tsv(centroids, features=FEATURES, newline="\n"):
    """Build a model TSV from ``(label, {feature: value})`` pairs; missing features default to 0."""
    rows = [["", "mbti", *features]]
    rows += [
        ["7", label, *(str(values.get(f, 0)) for f in features)]
        for label, values in centroids
    ]
    return "".join("\t".join(row) + newline for row in rows)


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(rows, schema):
    """Create a DataFrame from dicts or tuples; ``schema`` is DDL or the name of an archive table."""
    return SparkSession.active().createDataFrame(make_arrow_table(rows, schema))


def append_parquet_file(folder, name, rows):
    """Append a Parquet file to an archive table to simulate an incoming batch."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, name),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_archive(folder, **tables):
    """Write an archive with the given rows, leaving all other tables empty, and return its path."""
    for name in SCHEMAS:
        append_parquet_file(folder, name, tables.get(name, []))
    return str(folder)


@contextmanager
def setting(spark, name, value):
    """Temporarily override a Spark session config, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
