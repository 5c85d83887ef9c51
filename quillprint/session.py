"""Spark session defaults and shared storage for intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quillprint.errors import InputError
from quillprint.functions import named_columns
from quillprint.sources.filesystem import FileSystem

_STARTUP_CONFIG = {
    # A single feature extraction generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Annotation is expensive relative to the byte size of a post, so keep shuffle partitions small.
_DEFAULT_CONFIG = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project defaults; ``config`` overrides them."""
    builder = SparkSession.builder.appName("quillprint").config(
        map=_STARTUP_CONFIG | (config or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise InputError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _get_temp_dir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory in shared storage that is deleted when the application exits."""
    scratch_dir = f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    FileSystem(spark, scratch_dir).make_temporary_folder(scratch_dir)
    return scratch_dir


@contextmanager
def short_lived_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a scratch directory for large intermediate data and delete it when the block exits."""
    scratch_dir = create_scratch_dir(spark, purpose)
    try:
        yield scratch_dir
    finally:
        FileSystem(spark, scratch_dir).remove(scratch_dir)


def store(table: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Write ``table`` to a scratch directory as Parquet and read it back.

    As with ``materialize``, the result survives executor loss. It is also compressed, gives the
    optimiser size statistics and supports column pruning. ``compression`` defaults to the
    session's codec; prefer ``zstd`` for large text data.
    """
    path = f"{create_scratch_dir(table.sparkSession, purpose)}/rows"
    table.write.parquet(path, compression=compression)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` to the shared directory so that it survives executor loss."""
    spark = table.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return table.checkpoint()


def materialize_with_metrics(
    table: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Checkpoint ``table`` and return it with aggregate metrics observed during the write."""
    observation = Observation()
    checkpointed = materialize(
        table.observe(observation, *named_columns(**metric_exprs))
    )
    return checkpointed, observation.get


def create_local_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame with size statistics from a few local rows, such as model coefficients."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(pa.Table.from_pylist(rows, arrow_schema))


@cache
def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="quillprint-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
