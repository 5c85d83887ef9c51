"""Utilities for processing Arrow text batches on executors in size-bounded chunks."""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

WHITESPACE = " \t\n\v\f\r"

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20


class WordBuffer(NamedTuple):
    """A contiguous buffer of the words of several texts, each word followed by one space.

    Word i starts at ``content[starts[i]]``, and text j starts at word ``firsts[j]``. Both offset
    arrays have an extra trailing entry that marks the end.
    """

    content: np.ndarray
    starts: np.ndarray
    firsts: np.ndarray


class Shared:
    """A broadcast variable serialized with cloudpickle, since executors may lack its classes."""

    def __init__(self, spark: SparkSession, value: object):
        self.broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self):
        """The broadcast value, deserialized once per task."""
        return cloudpickle.loads(self.broadcast.value)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless already set, so long texts don't exhaust worker memory."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))


def runs(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding the last item, is below ``limit``."""
    chunk_ids = (np.cumsum(weights) - weights) // limit
    boundaries = [
        *np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(),
        len(weights),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries))


def slice_by_bytes(
    texts: pa.Array, limit: int = 2**20, row_bytes: int = 256
) -> Iterator[slice]:
    """Return slices of about ``limit`` bytes, counting ``row_bytes`` of overhead per row."""
    return runs(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + row_bytes,
        limit,
    )


def to_padded_bytes(
    texts: pa.Array, prefix: str, suffix: str
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text and return the concatenated UTF-8 bytes and the offset of each text."""
    padded = pc.binary_join_element_wise(
        prefix, texts.cast(pa.string()).fill_null(""), suffix, ""
    )
    _, offsets, content = padded.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(padded) + 1)
    return np.frombuffer(content, np.uint8, offsets[-1]), offsets


def split_words(texts: pa.Array, separators: bytes) -> WordBuffer:
    """Lowercase A-Z and split on the given ASCII separators, which must include the space."""
    raw, offsets = to_padded_bytes(texts, "", " ")
    separators_to_spaces = bytes.maketrans(separators, b" " * len(separators))
    content = np.frombuffer(
        raw.tobytes().lower().translate(separators_to_spaces), np.uint8
    )
    word_mask = content != ord(" ")
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    word_mask[ends] = True
    return WordBuffer(
        content[word_mask],
        lengths_to_offsets(ends - starts + 1),
        np.searchsorted(starts, offsets),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges, returning the range index and the value of each element."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )
