"""The latest fetch of every post, bucketed by author.

The store is a Spark table bucketed by ``user_id``. Timeline queries scan only the buckets of the
requested authors, and neither the limit nor any later grouping by author requires a shuffle.

Each delivery appends a layer of bucket files containing only the changed posts. When a post's
author changes, a tombstone row is written to the previous author's bucket. A layer becomes visible
only once its run is committed, so an interrupted merge has no effect.

Each layer also has an index of authors and fetch times, sorted by post id. Deliveries mostly
contain recent posts, so looking up their stored versions reads only the last few index files.
"""

import statistics
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from quillprint.functions import named_columns, quoted
from quillprint.operators.records import get_latest_fetches
from quillprint.operators.skew import (
    broadcast_if_small,
    first_per_group,
    look_up,
    narrowed,
    build_key_range_predicate,
    top_per_group,
)
from quillprint.operators.timelines import Timeline
from quillprint.session import materialize, materialize_with_metrics
from quillprint.sources.outputs import VersionedOutput
from quillprint.sources.tables import KeyedTable

POSTS_PER_BUCKET = 2**20
# One task reads each bucket, unless it is skewed: larger than both this and 4x the median size.
CROWDED_POSTS = 2**23

_FEWEST_BUCKETS, _MOST_BUCKETS = 32, 2**16
_MOST_ID_RANGES = 32
_VERSION = ("post_id", "user_id", "fetched_at", "line_id", "layer")


class AuthorStore:
    """A bucketed post store at ``path``. Supports a single writer and concurrent readers.

    ``profiles`` optionally stores the latest profile of each account, sorted by id.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self.profiles = KeyedTable(spark, f"{self.path}/profiles", ["user_id"])
        self._spark = spark
        self._output = VersionedOutput(spark, path)

    def exists(self) -> bool:
        """Return whether the store has a committed run."""
        return any(self._output.runs())

    def load(self, fetches: DataFrame, buckets: int | None = None) -> None:
        """Overwrite the store with the latest flattened ``fetches``, bucketed to fit their size."""
        default_buckets = min(
            max(fetches.count() // POSTS_PER_BUCKET, _FEWEST_BUCKETS), _MOST_BUCKETS
        )
        posts = get_latest_fetches(fetches, "post_id").withColumn(
            "is_withdrawn", lit(False)
        )
        if "line_id" not in posts.columns:
            posts = posts.selectExpr("*", "CAST(NULL AS bigint) AS line_id")
        self._add_layer(posts, layers=[], sizes=[0] * (buckets or default_buckets))

    def merge(self, fetches: DataFrame) -> int:
        """Upsert the ``fetches`` that are newer than the stored ones and return their count.

        Merging is idempotent, and deliveries may be split or applied in any order. Only the
        ``versions`` of the incoming posts are read from the store.
        """
        metadata = self._output.latest().notes
        incoming = materialize(get_latest_fetches(fetches, "post_id"))
        stored = first_per_group(
            self.versions(incoming), ["post_id"], "layer DESC"
        ).selectExpr(
            "post_id",
            "user_id AS former_author",
            "struct(fetched_at, line_id) AS former_fetch",
        )
        is_newer = "former_fetch IS NULL OR struct(fetched_at, line_id) > former_fetch"
        upserts, metrics = materialize_with_metrics(
            incoming.join(stored, "post_id", "left").filter(is_newer), posts="count(*)"
        )
        if metrics["posts"]:
            reassigned = upserts.filter(
                "former_fetch IS NOT NULL AND NOT former_author <=> user_id"
            )
            rows = upserts.selectExpr(
                *incoming.columns, "false AS is_withdrawn"
            ).unionByName(
                reassigned.selectExpr(
                    "post_id", "former_author AS user_id", "true AS is_withdrawn"
                ),
                allowMissingColumns=True,
            )
            self._add_layer(rows, metadata["layers"], metadata["sizes"])
        return metrics["posts"]

    def compact(self) -> None:
        """Compact the store into one layer, recomputing the bucket count for its current size."""
        self.load(self.read())

    def read(self) -> DataFrame:
        """Return a snapshot of the current version of every post."""
        metadata = self._output.latest().notes
        regular, skewed = self._scans(metadata, range(len(metadata["sizes"])))
        posts = _resolve_current_rows(regular, metadata)
        return (
            posts
            if skewed is None
            else posts.union(_resolve_current_rows(skewed, metadata))
        )

    def versions(self, posts: DataFrame) -> DataFrame:
        """Return the author and fetch history of the given ``post_id``s since the last full load.

        Only row groups near those ids are read. If there are too many ids to broadcast, up to 1% of
        neighbouring ids are returned as false positives. ``posts`` is evaluated several times.
        """
        metadata = self._output.latest().notes
        index_paths = [self._list_of(layer) for layer in metadata["layers"]]
        if all(map(self._output.files.exists, index_paths)):
            index_df = self._spark.read.parquet(*index_paths)
        else:
            index_df = _versions(self._split_scan(metadata))
        range_predicate, _ = build_key_range_predicate(posts, "post_id")
        return narrowed(index_df.filter(range_predicate), posts, "post_id")

    def timelines(self, authors: DataFrame, timeline: Timeline) -> DataFrame:
        """Return the original posts on each ``user_id``'s timeline. Evaluates ``authors`` twice."""
        metadata = self._output.latest().notes
        count = len(metadata["sizes"])
        by_bucket = authors.filter("user_id IS NOT NULL").groupBy(
            expr(_bucket_id_expr(count))
        )
        bounds = by_bucket.agg(F.min("user_id"), F.max("user_id")).collect()
        # Files are sorted by author, so for a few authors a range filter skips most of each bucket.
        ranges = [f"user_id BETWEEN {low} AND {high}" for _, low, high in bounds]
        range_predicate = (
            " OR ".join(ranges) if 0 < len(ranges) <= _MOST_ID_RANGES else "true"
        )
        predicate = f"({range_predicate}) AND {timeline.within_cutoff}"
        regular, skewed = self._scans(metadata, [bucket for bucket, *_ in bounds])
        ids = authors.select("user_id")
        matched = regular.filter(predicate).join(
            broadcast_if_small(ids), "user_id", "left_semi"
        )
        posts = timeline.originals(_resolve_current_rows(matched, metadata))
        if skewed is None:
            return posts
        skewed = look_up(
            skewed.filter(predicate), ids, ["user_id"], "post_id", "left_semi"
        )
        if timeline.limit is not None:
            # This bound retains the latest posts even if each one has a row in every layer.
            max_rows = (timeline.limit + skewed.filter("is_withdrawn").count()) * len(
                metadata["layers"]
            )
            latest = top_per_group(
                skewed, ["user_id"], "post_id DESC, layer DESC", max_rows, "_n"
            )
            skewed = latest.drop("_n").repartition(count, "user_id")
        return posts.union(timeline.originals(_resolve_current_rows(skewed, metadata)))

    def _scans(
        self, metadata: dict, buckets: Collection[int]
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return scans of the regular buckets (one task each) and any skewed ones (in splits)."""
        skew_threshold = max(CROWDED_POSTS, 4 * statistics.median(metadata["sizes"]))
        skewed = {
            bucket for bucket in buckets if metadata["sizes"][bucket] > skew_threshold
        }
        regular = _prune_buckets(self._bucketed_scan(metadata), set(buckets) - skewed)
        return regular, (
            _prune_buckets(self._split_scan(metadata), skewed) if skewed else None
        )

    def _split_scan(self, metadata: dict) -> DataFrame:
        return self._spark.read.schema(metadata["schema"]).parquet(
            self._location(metadata["layers"])
        )

    def _bucketed_scan(self, metadata: dict) -> DataFrame:
        with self._table_name() as name:
            self._spark.sql(f"""CREATE TABLE {name} ({metadata["schema"]}) USING parquet
                CLUSTERED BY (user_id) INTO {len(metadata["sizes"])} BUCKETS
                LOCATION {quoted(self._location(metadata["layers"]))}""")
            return self._spark.table(name)

    def _add_layer(self, rows: DataFrame, layers: list[str], sizes: list[int]) -> None:
        (bucket,) = named_columns(bucket=_bucket_id_expr(len(sizes)))
        with self._output.new_run() as run, self._table_name() as name:
            layer_name = run.folder.rpartition("/")[2]
            # Unlike hash partitioning, range partitioning spreads a skewed author across tasks.
            layer = rows.withColumn("layer", lit(run.number)).repartitionByRange(
                bucket, "user_id", "post_id"
            )
            writer = layer.write.bucketBy(len(sizes), "user_id").sortBy(
                "user_id", "post_id"
            )
            writer.saveAsTable(name, "parquet", path=self._location([layer_name]))
            written = self._spark.read.schema(layer.schema).parquet(run.folder)
            _versions(written).orderBy("post_id").write.parquet(
                self._list_of(layer_name)
            )
            added_counts = dict(written.groupBy(bucket).count().collect())
            run.notes.update(
                layers=[*layers, layer_name],
                sizes=[
                    size + added_counts.get(bucket_id, 0)
                    for bucket_id, size in enumerate(sizes)
                ],
                schema=", ".join(
                    f"`{column}` {data_type}" for column, data_type in layer.dtypes
                ),
            )

    def _list_of(self, layer: str) -> str:
        return f"{self.path}/by-id/{layer}"

    def _location(self, layers: list[str]) -> str:
        pattern = layers[0] if len(layers) == 1 else f"{{{','.join(layers)}}}"
        return f"{self._output.files.absolute(self.path)}/{pattern}"

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, since Spark supports bucketing only through its catalog.

        The table is external, so dropping it on exit leaves its files and DataFrames intact.
        """
        name = f"posts_by_author_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def _bucket_id_expr(count: int) -> str:
    """Return a SQL expression for the bucket id that Spark assigns to a row."""
    return f"pmod(hash(bigint(user_id)), {count})"


def _prune_buckets(scan: DataFrame, buckets: Collection[int]) -> DataFrame:
    """Filter on the bucket id suffix of each file name, so Spark never opens the other files."""
    bucket_id = r"int(regexp_extract(_metadata.file_name, r'_(\d+)\.[^_]*$', 1))"
    return scan.filter(
        f"{bucket_id} IN ({', '.join(map(str, sorted(buckets))) or 'NULL'})"
    )


def _versions(rows: DataFrame) -> DataFrame:
    return rows.filter("NOT is_withdrawn").select(*_VERSION)


def _resolve_current_rows(rows: DataFrame, metadata: dict) -> DataFrame:
    """Keep the latest row per author and post, then drop tombstones."""
    if len(metadata["layers"]) > 1:
        rows = first_per_group(rows, ["user_id", "post_id"], "layer DESC")
    return rows.filter("NOT is_withdrawn").drop("is_withdrawn", "layer")
