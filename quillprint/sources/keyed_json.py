"""A splittable reader for a file containing one JSON object of any size, even on a single line.

Whether a comma separates top-level members depends on all preceding input. The first pass therefore
summarizes each byte range twice: once assuming it starts outside a string and once inside. A prefix
scan over the summaries resolves each range's initial parser state, and a second pass extracts the
members that start in it. Parsing the members is left to Spark.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from quillprint.errors import InputError
from quillprint.session import create_local_table, materialize_with_metrics
from quillprint.sources.filesystem import FileSystem

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_BYTES = 16 * 2**20

_MEMBERS = "offset bigint, member binary"
_BLANKS = b" \t\r\n"
_FIRST_LOOK_AHEAD = 2**16
# Spark cannot parse a longer value. Stray quotes can make the rest of a file look like one member.
_LONGEST_MEMBER = 2**30


def read_members(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per ``member`` (the raw text of a key-value pair) with its byte ``offset``.

    If the file is truncated or is not a single JSON object, at least one row has a null member.
    """
    filesystem = FileSystem(spark, path)
    if not filesystem.is_file(path):
        raise InputError(f"There is no file at {path}.")
    uri = filesystem.uri_for_tasks(path)
    size = filesystem.size(path)
    step = min(RANGE_BYTES, size // spark.sparkContext.defaultParallelism + 1)
    num_partitions = max(spark.sparkContext.defaultParallelism, size // (128 * 2**20))

    def summarize_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _open(uri) as file:
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                yield pa.RecordBatch.from_pylist([_summarize_chunk(file, start, step)])

    def extract_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _open(uri) as file:
            for state in (state for batch in batches for state in batch.to_pylist()):
                by_offset = dict(_members(file, step=step, **state))
                columns = pa.array(by_offset.keys(), pa.int64()), pa.array(
                    by_offset.values(), pa.binary()
                )
                yield pa.record_batch(list(columns), ["offset", "member"])

    ranges = spark.range(0, max(size, 1), step, num_partitions)
    states, metrics = materialize_with_metrics(
        ranges.mapInArrow(
            summarize_ranges, "start bigint, quotes bigint, rises array<bigint>"
        )
        .selectExpr(
            "*", "int((sum(quotes) OVER (ORDER BY start) - quotes) % 2) AS in_string"
        )
        .selectExpr(
            "*",
            "sum(rises[in_string]) OVER (ORDER BY start) - rises[in_string] AS depth",
        ),
        is_closed="sum(quotes) % 2 = 0 AND sum(rises[in_string]) = 0",
    )
    if metrics["is_closed"]:
        repartitioned = states.select("start", "in_string", "depth").repartition(
            num_partitions
        )
        members = repartitioned.mapInArrow(extract_members, _MEMBERS)
    else:
        members = create_local_table(spark, [{"offset": size}], _MEMBERS)
    return members.selectExpr("offset", "string(member) AS member")


def _open(uri: str) -> pa.NativeFile:
    arrow_fs, path = fs.FileSystem.from_uri(uri)
    return arrow_fs.open_input_file(path)


def _read_range(file: pa.NativeFile, start: int, end: int) -> tuple[int, bytes]:
    """Return a range's offset and bytes, advancing both ends to avoid splitting an escape."""

    def align_offset(offset: int) -> int:
        while 0 < offset < file.size() and file.read_at(1, offset - 1) == b"\\":
            offset += 1
        return min(offset, file.size())

    start = align_offset(start)
    return start, file.read_at(align_offset(end) - start, start)


def _scan_json_structure(
    content: bytes, in_string: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return positions and depth deltas of unquoted commas and brackets, and the quote count."""
    codes = np.frombuffer(
        content.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    positions = np.flatnonzero(np.isin(np.arange(256), list(b'",{}[]'))[codes])
    is_quote = codes[positions] == ord('"')
    positions = positions[~is_quote & (np.cumsum(is_quote) % 2 == in_string)]
    depth_deltas = np.isin(codes[positions], list(b"{[")).astype(int) - np.isin(
        codes[positions], list(b"}]")
    )
    return positions, depth_deltas, int(is_quote.sum())


def _summarize_chunk(file: pa.NativeFile, start: int, step: int) -> dict:
    _, content = _read_range(file, start, start + step)
    (_, outside_deltas, quote_count), (_, inside_deltas, _) = _scan_json_structure(
        content, 0
    ), _scan_json_structure(content, 1)
    return {
        "start": start,
        "quotes": quote_count,
        "rises": [int(outside_deltas.sum()), int(inside_deltas.sum())],
    }


def _members(
    file: pa.NativeFile, start: int, step: int, in_string: int, depth: int
) -> Iterator[tuple[int, bytes | None]]:
    """Yield ``(offset, member)`` after each separator in this range, with ``None`` if malformed."""

    def find_separators(text: bytes) -> list[int]:
        positions, depth_deltas, _ = _scan_json_structure(text, in_string)
        return positions[
            depth + np.cumsum(depth_deltas) + (depth_deltas < 0) == 1
        ].tolist()

    offset, content = _read_range(file, start, start + step)
    range_separators = separators = find_separators(content)
    look_ahead = _FIRST_LOOK_AHEAD
    while (
        (range_separators or not start)
        and separators == range_separators
        and offset + len(content) < file.size()
    ):
        if look_ahead > _LONGEST_MEMBER:
            yield offset, None
            return
        _, content = _read_range(file, start, start + step + look_ahead)
        separators = find_separators(content)
        look_ahead = 2 * look_ahead
    if not start and not content.lstrip(_BLANKS).startswith(b"{"):
        yield offset, None
    for left, right in zip(range_separators, [*separators[1:], len(content)]):
        member = content[left + 1 : right]
        delimiters = content[left : left + 1] + content[right : right + 1]
        if member.strip(_BLANKS):
            yield offset + left + 1, (
                member if delimiters in (b"{,", b",,", b",}", b"{}") else None
            )
        elif delimiters not in (b"{}", b"}"):
            yield offset + left + 1, None
