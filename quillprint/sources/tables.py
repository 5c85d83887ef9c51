"""Merge-on-read Parquet tables that support upserts and deletes without a full rewrite."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from quillprint.errors import InputError
from quillprint.operators.skew import (
    first_per_group,
    fits_broadcast,
    build_key_range_predicate,
    row_count_fits_broadcast,
    split_by_bloom_filter,
)
from quillprint.sources.outputs import VersionedOutput, OutputRun

MAX_LAYERS = 8

_TIER_RATIO = 4


class KeyedTable:
    """A table with one row per key, stored as a base layer plus newer delta layers.

    Each layer is a run of a ``VersionedOutput``, so an interrupted write has no effect. The cost of
    an upsert is proportional to the change, and reads do not shuffle the base as long as the changed
    keys can be broadcast. Above ``MAX_LAYERS``, the newest layers of similar size are compacted.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.keys = list(keys)
        self._spark = spark
        self._output = VersionedOutput(spark, path)
        self._own_folders: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return bool(self._layers())

    def version(self) -> int:
        """Return the table version, which starts at 0 and increases with every write."""
        return next((run.number for run in self._output.runs()), 0)

    def read(self) -> DataFrame:
        """Return a snapshot that stays readable until the second subsequent compaction or overwrite."""
        layers = self._layers()
        if not layers:
            raise InputError(f"No table is stored at {self._output.path}.")
        return self._combine(layers).filter("NOT is_deleted").drop("is_deleted")

    def look_up(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows whose single numeric key occurs in ``lookup_df``.

        ``lookup_df`` is evaluated several times. Its key ranges are pushed down to the scan, which
        skips all files and row groups outside those ranges in layers that are sorted by key.
        """
        (key,) = self.keys
        keys_df = lookup_df.select(key)
        range_predicate, key_count = build_key_range_predicate(keys_df, key)
        if row_count_fits_broadcast(keys_df, key_count):
            keys_df = broadcast(keys_df)
        return self.read().filter(range_predicate).join(keys_df, key, "left_semi")

    def replace(self, rows: DataFrame, in_key_order: bool = False) -> None:
        """Overwrite the table with ``rows``. Sorting by key costs a shuffle but speeds up ``look_up``."""
        self._remove_superseded()
        self._write(rows.orderBy(self.keys) if in_key_order else rows, covers_from=0)

    def upsert(self, changes_df: DataFrame) -> None:
        """Upsert one row per key; rows whose optional ``is_deleted`` column is true delete the key."""
        self._write(changes_df)
        layers = self._layers()
        if len(layers) > MAX_LAYERS:
            self._fold(layers)

    def _layers(self) -> list[OutputRun]:
        """Return the runs that make up the table, oldest first."""
        layers: list[OutputRun] = []
        for run in self._output.runs():
            if not layers or run.number < layers[0].notes["covers_from"]:
                layers.insert(0, run)
                if run.notes["covers_from"] <= 1:
                    break
        return layers

    def _combine(self, layers: list[OutputRun]) -> DataFrame:
        base_layer, *delta_layers = layers
        reader = self._spark.read.schema(base_layer.notes["schema"])
        df = reader.parquet(base_layer.folder)
        if delta_layers:
            changes_df = reader.parquet(*(layer.folder for layer in delta_layers))
            latest_df = first_per_group(changes_df, self.keys, "_run DESC")
            df = latest_df.unionByName(
                self._unchanged(df, changes_df.select(self.keys))
            )
        return df.drop("_run")

    def _unchanged(self, base_df: DataFrame, changed_keys_df: DataFrame) -> DataFrame:
        """Anti-join the changed keys; for too many ids to broadcast, a Bloom filter limits the shuffle."""
        if fits_broadcast(changed_keys_df):
            return base_df.join(broadcast(changed_keys_df), self.keys, "left_anti")
        if [dtype for _, dtype in changed_keys_df.dtypes] != ["bigint"]:
            return base_df.join(changed_keys_df, self.keys, "left_anti")
        candidates_df, unmatched_dfs = split_by_bloom_filter(
            base_df, changed_keys_df, *self.keys
        )
        return reduce(
            DataFrame.unionByName,
            unmatched_dfs,
            candidates_df.join(changed_keys_df, self.keys, "left_anti"),
        )

    def _write(self, rows: DataFrame, covers_from: int | None = None) -> None:
        if "is_deleted" not in rows.columns:
            rows = rows.withColumn("is_deleted", lit(False))
        with self._output.new_run() as run:
            layer_df = rows.withColumn("_run", lit(run.number))
            layer_df.write.parquet(run.folder)
            run.notes["schema"] = layer_df.schema.toDDL()
            run.notes["covers_from"] = (
                run.number if covers_from is None else covers_from
            )
        self._own_folders.add(run.folder)

    def _remove_superseded(self) -> None:
        """Delete the layers written by this instance that have already been superseded."""
        for folder in self._own_folders - {layer.folder for layer in self._layers()}:
            self._output.files.remove(folder)
            self._own_folders.discard(folder)

    def _fold(self, layers: list[OutputRun]) -> None:
        self._remove_superseded()
        layer_sizes = [self._output.files.size(layer.folder) for layer in layers]
        start = len(layers) - 2
        while start > 0 and layer_sizes[start - 1] <= _TIER_RATIO * sum(
            layer_sizes[start:]
        ):
            start -= 1
        compacted_df = self._combine(layers[start:])
        if start == 0:
            compacted_df = compacted_df.filter("NOT is_deleted")
        self._write(
            compacted_df.orderBy(self.keys),
            covers_from=layers[start].notes["covers_from"],
        )
