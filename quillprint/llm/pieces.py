"""Piece tables: a text represented as an array of descriptors over two immutable buffers.

A descriptor holds a ``buffer`` id (the row's text, or the sentinel buffer shared by all rows) and
the ``start`` and ``length`` of a byte range in that buffer. Splitting and reordering only modify
descriptors, so their cost is independent of text length. Bytes are read only when a table is
rendered or hashed.
"""

import hashlib
from collections.abc import Sequence
from itertools import accumulate, islice, pairwise

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from quillprint.functions import quoted
from quillprint.functions.vectors import array

TEXT_BUFFER, SENTINEL_BUFFER = 0, 1


def whole(text: str) -> str:
    """Return SQL for a piece table with a single descriptor covering all of ``text``."""
    return array([_make_piece(TEXT_BUFFER, 0, f"octet_length({text})")])


def sentinel_pieces(sentinels: Sequence[str]) -> str:
    """Return SQL for one descriptor per sentinel, pointing into the concatenated sentinel buffer."""
    lengths = [len(sentinel.encode()) for sentinel in sentinels]
    starts = accumulate(lengths, initial=0)
    return array(
        _make_piece(SENTINEL_BUFFER, *extent) for extent in zip(starts, lengths)
    )


def cut(piece: str, offsets: Sequence[str]) -> str:
    """Split a descriptor at ascending byte offsets. Equal offsets produce an empty piece."""
    bounds = pairwise(["0", *offsets, f"{piece}.length"])
    return array(
        _make_piece(f"{piece}.buffer", f"{piece}.start + {start}", f"{end} - ({start})")
        for start, end in bounds
    )


def permute(pieces: str, order: Sequence[int]) -> str:
    """Reorder the ``pieces`` column so that the n-th descriptor is ``pieces[order[n]]``."""
    return array(f"{pieces}[{index:d}]" for index in order)


def invert_permutation(order: Sequence[int]) -> list[int]:
    """Return the inverse of ``order``, which undoes ``permute``."""
    return sorted(range(len(order)), key=order.__getitem__)


def render(pieces: str, text: str, sentinels: Sequence[str] = ()) -> str:
    """Return SQL that materialises a piece table as a string."""
    buffer_expr = (
        f"if(piece.buffer = {TEXT_BUFFER}, {text}, {quoted(''.join(sentinels))})"
    )
    content_expr = (
        f"string(substring(binary({buffer_expr}), piece.start + 1, piece.length))"
    )
    return f"array_join(transform({pieces}, piece -> {content_expr}), '')"


def sha256(pieces: str, text: str, sentinels: Sequence[str] = ()) -> Column:
    """Compute the SHA-256 hex digest of the ``render`` output incrementally, without materialising it."""
    sentinel_buffer = "".join(sentinels).encode()

    @arrow_udf("string")
    def hash_piece_tables(tables: pa.Array, texts: pa.Array) -> pa.Array:
        descriptors = zip(
            *(field.to_numpy().tolist() for field in tables.flatten().flatten())
        )
        digests = []
        for num_pieces, row_text in zip(tables.value_lengths().to_pylist(), texts):
            buffers = (memoryview(row_text.as_buffer()), sentinel_buffer)
            hasher = hashlib.sha256()
            for buffer_id, start, length in islice(descriptors, num_pieces):
                hasher.update(buffers[buffer_id][start : start + length])
            digests.append(hasher.hexdigest())
        return pa.array(digests, pa.string())

    # Spark fails to plan a Python UDF whose arguments contain SQL lambdas unless it is nondeterministic.
    return hash_piece_tables.asNondeterministic()(expr(pieces), expr(f"binary({text})"))


def _make_piece(buffer: int | str, start: int | str, length: int | str) -> str:
    return f"named_struct('buffer', {buffer}, 'start', {start}, 'length', {length})"
