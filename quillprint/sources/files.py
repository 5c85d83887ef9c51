"""Read whole text files as rows and write rows as files."""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quillprint.errors import InputError, must_exist
from quillprint.functions import let
from quillprint.session import materialize_with_metrics
from quillprint.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

_MAX_FILE_NAME_LENGTH = 200


def require_extension(path: str, extension: str, description: str) -> None:
    """Fail fast if ``path`` does not have the expected extension."""
    if not path.rstrip("/").endswith(extension):
        raise InputError(f"The {description} path must end in {extension}: {path}")


def read_files(spark: SparkSession, path: str, include_empty: bool = True) -> DataFrame:
    """Read a file, folder tree or glob as one ``(folder_name, file_name, content)`` row per file."""
    with must_exist(path):
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
    rows = files.selectExpr(
        "_metadata.file_path AS uri", "CAST(content AS string) AS content"
    )
    if include_empty:
        rows = rows.unionByName(_list_empty_files(files), allowMissingColumns=True)
    return rows.selectExpr(
        f"{_path_segment_expr(-2)} AS folder_name",
        f"{_path_segment_expr(-1)} AS file_name",
        "content",
    )


def read_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream one ``(file_name, content)`` row per non-empty file that arrives in a folder."""
    files = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        folder, True
    )
    rows = files.selectExpr("_metadata.file_path AS uri", "value AS content")
    return rows.selectExpr(f"{_path_segment_expr(-1)} AS file_name", "content")


def materialize_and_log_rejections(
    parsed: DataFrame, file_type: str, reasons: Sequence[str]
) -> DataFrame:
    """Materialize parsed files and log a count for each ``status`` listed in ``reasons``."""
    metric_exprs = {
        reason: f"struct(count_if(status = '{reason}'), min(if(status = '{reason}', file_name, NULL)))"
        for reason in reasons
    }
    materialized, metrics = materialize_with_metrics(parsed, **metric_exprs)
    for status, (count, example) in metrics.items():
        if count:
            log.warning(
                "Rejected %d %s file(s) as %s, such as %s.",
                count,
                file_type,
                status,
                example,
            )
    return materialized


@contextmanager
def joining_parts(
    spark: SparkSession, path: str, head: str, tail: str = ""
) -> Iterator[str]:
    """Yield a staging folder for Spark, then concatenate its part files in order into ``path``.

    The file starts with ``head``, ends with ``tail``, and is written only if the block succeeds.
    """
    filesystem = FileSystem(spark, path)
    staging_dir = f"{path}.draft-{uuid.uuid4().hex}"
    if filesystem.exists(path) and not filesystem.is_file(path):
        raise InputError(f"{path} is a folder; name a path for a single file.")
    try:
        yield staging_dir
        part_names = [
            name for name in filesystem.names(staging_dir) if name.startswith("part-")
        ]
        ordered_names = [
            "head",
            *sorted(part_names, key=lambda name: int(name.split("-")[1])),
            "tail",
        ]
        filesystem.write_text(f"{staging_dir}/head", [head])
        filesystem.write_text(f"{staging_dir}/tail", [tail])
        filesystem.concatenate(
            [
                p
                for name in ordered_names
                if filesystem.size(p := f"{staging_dir}/{name}")
            ],
            path,
        )
    finally:
        filesystem.remove(staging_dir)


def unpack_files(files: DataFrame, folder: str) -> None:
    """Write each ``(folder_name, file_name, content)`` row as a file under ``folder``.

    Files are written on the executors, with names escaped by ``stored_name``. Null content produces
    an empty file.
    """
    target_fs = FileSystem(files.sparkSession, folder)
    target_fs.make_folder(folder)
    target_uri = target_fs.uri_for_tasks(folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(target_uri)
        for batch in batches:
            for name in batch["folder_name"].unique().to_pylist():
                arrow_fs.create_dir(f"{root}/{name}")
            for row in batch.to_pylist():
                path = f"{root}/{row['folder_name']}/{row['file_name']}"
                with arrow_fs.open_output_stream(path, compression=None) as stream:
                    stream.write(row["content"])
        yield from ()

    escaped = files.selectExpr(
        f"{stored_name('folder_name')} AS folder_name",
        f"{stored_name('file_name')} AS file_name",
        "CAST(coalesce(content, '') AS binary) AS content",
    )
    escaped.mapInArrow(write_batches, "written int").write.format("noop").mode(
        "append"
    ).save()


def stored_name(name: str) -> str:
    """Return a SQL expression for the name that ``unpack_files`` gives a file or folder.

    The name is escaped to prevent path traversal and to stop Spark from treating the file as hidden.
    If the result is too long for a file system, all but its suffix is replaced with a hash.
    """
    escaped = (
        f"regexp_replace(replace(url_encode({name}), '*', '%2A'), '^(?![^._])', '~')"
    )
    hashed = "concat('~', sha2(escaped, 256), right(escaped, 16))"
    return let(
        "escaped",
        escaped,
        f"if(length(escaped) > {_MAX_FILE_NAME_LENGTH}, {hashed}, escaped)",
    )


def with_original_names(unpacked: DataFrame, originals: DataFrame) -> DataFrame:
    """Join ``originals`` on the stored name to restore its ``file_name`` and other columns."""
    name_lookup = originals.selectExpr(
        "*", f"{stored_name('file_name')} AS stored_name"
    )
    rows = unpacked.withColumnRenamed("file_name", "stored_name")
    return rows.join(name_lookup, "stored_name").drop("stored_name")


def _list_empty_files(files: DataFrame) -> DataFrame:
    """List zero-byte files, which must be reported even though Spark never scans them.

    Spark's existing file listing is converted to a DataFrame without leaving the JVM.
    """
    spark = files.sparkSession
    uris = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(files._jdf.inputFiles())
        .toList()
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    listed = DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")
    normalized_uri = expr("regexp_replace(uri, '^[^/]*/+', '') AS uri")
    scanned = files.selectExpr("_metadata.file_path AS uri")
    return listed.select(normalized_uri).join(
        scanned.select(normalized_uri), "uri", "anti"
    )


def _path_segment_expr(position: int) -> str:
    return (
        f"url_decode(replace(try_element_at(split(uri, '/'), {position}), '+', '%2B'))"
    )
