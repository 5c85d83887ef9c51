"""Versioned outputs that can be rewritten at any time without exposing partial writes.

Each write goes to a new ``run-NNNNNNNN`` folder and finishes by writing a commit marker. Versioned
data is read directly from those runs. For a *published* output, the latest run is moved to the
user-specified path, so external tools see only the current rows. The run it replaces is archived
under ``<path>.runs``; previous outputs are never deleted.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from quillprint.errors import InputError
from quillprint.sources.filesystem import FileSystem

_RUN_NAME_PATTERN = re.compile(r"run-(\d{8})")
_COMMIT_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class OutputRun:
    """A single write to an output. ``notes`` is the metadata stored in its commit marker."""

    number: int
    folder: str
    notes: dict


class VersionedOutput:
    """An output stored as numbered runs under ``path``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self.files = FileSystem(spark, path)

    @contextmanager
    def new_run(self, **notes) -> Iterator[OutputRun]:
        """Yield a new run to write to, and commit it if the block succeeds."""
        number = max(self._numbers(), default=0) + 1
        run = OutputRun(number, self._folder(number), notes)
        yield run
        self.files.write_text(f"{run.folder}/{_COMMIT_MARKER}", [json.dumps(run.notes)])

    def runs(self) -> Iterator[OutputRun]:
        """Yield the committed runs, newest first."""
        for number in reversed(self._numbers()):
            marker = f"{self._folder(number)}/{_COMMIT_MARKER}"
            if self.files.exists(marker):
                yield OutputRun(
                    number,
                    self._folder(number),
                    json.loads(self.files.read_text(marker)),
                )

    def latest(self) -> OutputRun:
        """Return the latest committed run."""
        run = next(self.runs(), None)
        if run is None:
            raise InputError(f"No job has finished writing to {self.path}.")
        return run

    def _numbers(self) -> list[int]:
        matches = map(_RUN_NAME_PATTERN.fullmatch, self.files.names(self.path))
        return [int(match[1]) for match in matches if match]

    def _folder(self, number: int) -> str:
        return f"{self.path}/run-{number:08d}"


@contextmanager
def publishing(spark: SparkSession, path: str, **notes) -> Iterator[str]:
    """Yield a staging folder that replaces ``path`` if the block succeeds."""
    path = path.rstrip("/")
    filesystem = FileSystem(spark, path)
    history_dir = f"{path}.runs"
    path_exists = filesystem.exists(path)
    if (
        path_exists
        and filesystem.names(path)
        and not filesystem.exists(f"{path}/{_COMMIT_MARKER}")
    ):
        raise InputError(f"{path} exists and is no earlier output; name a new path.")
    with VersionedOutput(spark, history_dir).new_run(**notes) as run:
        yield run.folder
    if path_exists:
        filesystem.move(
            path, f"{history_dir}/replaced-{datetime.now(UTC):%Y%m%d-%H%M%S-%f}"
        )
    filesystem.move(run.folder, path)


def read_published_metadata(spark: SparkSession, path: str) -> dict:
    """Read the commit metadata of the output published at ``path``."""
    filesystem = FileSystem(spark, path)
    if not filesystem.exists(f"{path}/{_COMMIT_MARKER}"):
        raise InputError(f"No job has finished writing to {path}.")
    return json.loads(filesystem.read_text(f"{path}/{_COMMIT_MARKER}"))


def write_tables(path: str, **tables: DataFrame) -> None:
    """Publish tables in a single commit, each as Parquet in a subfolder named after it."""
    spark = next(iter(tables.values())).sparkSession
    schemas = {name: table.schema.toDDL() for name, table in tables.items()}
    with publishing(spark, path, schemas=schemas) as folder:
        for name, table in tables.items():
            table.write.parquet(f"{folder}/{name}")


def read_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the tables that ``write_tables`` published at ``path``."""
    return {
        name: spark.read.schema(schema).parquet(f"{path}/{name}")
        for name, schema in read_published_metadata(spark, path)["schemas"].items()
    }
