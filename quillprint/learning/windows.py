"""Vectorised NumPy and Arrow routines that run inside the phrase miner's tasks.

Texts are tokens joined by single spaces, and ``places`` batches pair each text with its start
positions. A *window* holds the tokens from a start position up to the level's maximum phrase
length, and represents all phrases that start there.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A digest's high bits select a Bloom filter word, and its low bits select four bits in that word.
WORD_SHIFT, BIT_SHIFTS = 24, (0, 6, 12, 18)
TALLIES = pa.schema(
    {"phrase": pa.string(), "n_tokens": pa.int32()}
    | dict.fromkeys(("n_texts", "n_posts", "digest"), pa.int64())
)

_RUN_BYTES = 8 * 2**20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _EncodedTokens:
    """The flattened tokens of a batch of texts, dictionary-encoded as ``ids`` into ``words``."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.split_pattern(texts.cast(pa.string()), " ")
        encoded = token_lists.flatten().dictionary_encode()
        self.offsets = token_lists.offsets.to_numpy()
        self.words = encoded.dictionary
        self.ids = encoded.indices.to_numpy()
        self._hashes = pd.util.hash_array(self.words.to_numpy(False), categorize=False)

    def locate(self, starts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, flat position and remaining token count for each of ``starts``."""
        text_indices = pc.list_parent_indices(starts).to_numpy()
        positions = self.offsets[text_indices] + starts.flatten().to_numpy() - 1
        return text_indices, positions, self.offsets[text_indices + 1] - positions

    def digests(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Return a non-negative hash of the phrase at each position, stable across tasks."""
        hashes = np.zeros(len(positions), np.uint64)
        for offset in range(length if len(positions) else 0):
            hashes = (hashes ^ self._hashes[self.ids[positions + offset]]) * _MULTIPLIER
            hashes ^= hashes >> 32
        return (hashes >> 1).astype(np.int64)

    def phrases(self, positions: np.ndarray, length: int) -> pa.Array:
        """Return the phrase of ``length`` tokens at each position."""
        tokens = self.words.take(
            self.ids[(positions[:, None] + np.arange(length)).ravel()]
        )
        offsets = np.arange(len(positions) + 1) * length
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")


def sift(places: pa.RecordBatch, filters: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Keep the ``starts`` whose phrases pass each length's Bloom filter and have a next token."""
    tokens = _EncodedTokens(places["text"])
    text_indices, positions, n_remaining = tokens.locate(places["starts"])
    candidates = np.flatnonzero(n_remaining > max(filters))
    for length, bloom_filter in sorted(filters.items(), reverse=True):
        digests = tokens.digests(positions[candidates], length)
        masks = np.bitwise_or.reduce(
            [1 << (digests >> shift & 63) for shift in BIT_SHIFTS]
        )
        candidates = candidates[
            bloom_filter[(digests >> WORD_SHIFT) % len(bloom_filter)] & masks == masks
        ]
    rows, starts = _group_sorted_values(
        text_indices[candidates],
        pa.array(positions[candidates] - tokens.offsets[text_indices[candidates]] + 1),
    )
    return places.drop_columns("starts").take(rows).append_column("starts", starts)


def pack(
    places: Iterable[pa.RecordBatch],
    lengths: range,
    crowded: Sequence[int],
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Serialise each batch's distinct windows into one compressed ``block`` per ``bucket``."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in _rebatch(places, lengths[-1]):
        if aggregates := list(_aggregate_windows(batch, lengths, crowded)):
            digests, lines = zip(*aggregates)
            bucket_ids = np.concatenate(digests) % buckets
            order = np.argsort(bucket_ids)
            used_buckets, bucket_lines = _group_sorted_values(
                bucket_ids[order], pa.concat_arrays(lines).take(order)
            )
            blocks = [
                compress(block.as_buffer())
                for block in pc.binary_join(bucket_lines, "\n")
            ]
            yield pa.record_batch({"bucket": used_buckets, "block": blocks})


def tally(bucket: pa.Table, min_texts: int) -> pa.Table:
    """Count a bucket's phrases and return the candidates for maximal phrases.

    A candidate is frequent, left-diverse (not always preceded by the same token) and has no
    frequent extension in this bucket. The result also lists prefixes (a frequent phrase minus its
    last token) that were counted outside this bucket, with all columns but ``phrase`` null.
    """
    decompress = zstandard.ZstdDecompressor().decompress
    blocks = pa.array(map(decompress, bucket["block"].to_pylist()), pa.string())
    fields = pc.split_pattern(
        pc.split_pattern(blocks, "\n").flatten(), " ", max_splits=4
    )
    *numeric_fields, prev_tokens, windows = (
        pc.list_element(fields, n) for n in range(5)
    )
    skip_lengths, text_counts, post_counts = (
        column.cast(pa.int64()).to_numpy() for column in numeric_fields
    )
    prev_tokens = pc.if_else(
        pc.equal(prev_tokens, ""), -1, prev_tokens.dictionary_encode().indices
    ).to_numpy()
    tokens = _EncodedTokens(windows)
    positions = tokens.offsets[:-1]
    widths = np.diff(tokens.offsets)
    active = np.arange(len(positions))
    groups = np.zeros(len(positions), np.int64)
    is_frequent = is_left_diverse = np.zeros(1, bool)
    phrase_starts = n_texts = n_posts = np.zeros(1, np.int64)
    results = []
    for length in count():
        codes, representatives = _factorize(
            groups[active] << 32 | tokens.ids[positions[active] + length]
        )
        is_counted = skip_lengths[active] <= length
        next_n_texts = _sums(codes, text_counts[active] * is_counted)
        is_extended = np.zeros(len(phrase_starts), bool)
        is_extended[groups[active[representatives[next_n_texts >= min_texts]]]] = True
        if (is_candidate := is_frequent & is_left_diverse & ~is_extended).any():
            columns = {
                "phrase": tokens.phrases(phrase_starts[is_candidate], length),
                "n_tokens": np.full(is_candidate.sum(), length, np.int32),
                "n_texts": n_texts[is_candidate],
                "n_posts": n_posts[is_candidate],
                "digest": tokens.digests(phrase_starts[is_candidate], length),
            }
            results.append(pa.table(columns))
        if length and (is_external_prefix := is_extended & ~is_frequent).any():
            results.append(
                pa.table(
                    {
                        "phrase": tokens.phrases(
                            phrase_starts[is_external_prefix], length
                        )
                    }
                )
            )
        if not len(active):
            return pa.concat_tables(
                [TALLIES.empty_table(), *results], promote_options="default"
            )
        phrase_starts = positions[active[representatives]]
        n_texts = next_n_texts
        n_posts = _sums(codes, post_counts[active] * is_counted)
        is_frequent = next_n_texts >= min_texts
        is_left_diverse = (
            _common_value_per_group(prev_tokens[active], codes, representatives) < 0
        )
        groups[active] = codes
        may_be_frequent = _sums(codes, text_counts[active])[codes] >= min_texts
        active = active[may_be_frequent & (widths[active] > length + 1)]


def _aggregate_windows(
    places: pa.RecordBatch, lengths: range, crowded: Sequence[int]
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield the bucketing digest and a serialised line for each distinct window.

    A line holds the skip length (phrases up to this length are not counted), the text and post
    counts, the token that always precedes the window, if any, and the window itself. A phrase that
    already occurred in the same text is skipped. To mitigate skew, a hot prefix in ``crowded``
    produces a separate window for each length, bucketed by its own digest.
    """
    tokens = _EncodedTokens(places["text"])
    copies = places["copies"].to_numpy()
    text_indices, positions, n_remaining = tokens.locate(places["starts"])
    widths = np.minimum(n_remaining, lengths[-1])
    prev_tokens = np.where(
        positions > tokens.offsets[text_indices], tokens.ids[positions - 1], -1
    )
    is_hot = np.isin(tokens.digests(positions, lengths[0] - 1), crowded)
    digests = tokens.digests(positions, lengths[0])
    skip_lengths = np.full(len(positions), lengths[0] - 1)
    active = np.arange(len(positions))
    groups = np.zeros(len(positions), np.int64)
    for length in range(1, widths.max(initial=0) + 1):
        active = active[widths[active] >= length]
        groups[active], _ = _factorize(
            groups[active] << 32 | tokens.ids[positions[active] + length - 1]
        )
        if length not in lengths:
            continue
        skip_lengths[active[is_hot[active]]] = length - 1
        skip_lengths[
            active[pd.Index(text_indices[active] << 32 | groups[active]).duplicated()]
        ] = length
        to_emit = active[is_hot[active] | (widths[active] == length)]
        if not len(to_emit):
            continue
        codes, representatives = _factorize(
            skip_lengths[to_emit] << 32 | groups[to_emit]
        )
        distinct_rows = to_emit[representatives]
        common_prev = _common_value_per_group(
            prev_tokens[to_emit], codes, representatives
        )
        numeric_fields = (
            skip_lengths[distinct_rows],
            np.bincount(codes),
            _sums(codes, copies[text_indices[to_emit]]),
        )
        lines = pc.binary_join_element_wise(
            *(pa.array(column).cast(pa.string()) for column in numeric_fields),
            tokens.words.take(pa.array(common_prev, mask=common_prev < 0)).fill_null(
                ""
            ),
            tokens.phrases(positions[distinct_rows], length),
            " ",
        )
        hot_rows = distinct_rows[is_hot[distinct_rows]]
        digests[hot_rows] = tokens.digests(positions[hot_rows], length)
        yield digests[distinct_rows], lines


def _rebatch(
    places: Iterable[pa.RecordBatch], max_length: int
) -> Iterator[pa.RecordBatch]:
    """Merge and split batches so that each one's texts and windows total about ``_RUN_BYTES``."""
    buffered, buffered_bytes = [], 0
    for batch in filter(len, places):
        text_bytes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        row_bytes = text_bytes + batch[
            "starts"
        ].value_lengths().to_numpy() * np.minimum(text_bytes, max_length)
        cumulative_bytes = buffered_bytes + np.cumsum(row_bytes)
        split_points = (
            np.flatnonzero(np.diff(cumulative_bytes // _RUN_BYTES, prepend=0)) + 1
        )
        *chunks, remainder = (
            batch[a:b] for a, b in pairwise([0, *split_points, len(batch)])
        )
        for chunk in chunks:
            yield pa.Table.from_batches(
                [*buffered, chunk]
            ).combine_chunks().to_batches()[0]
            buffered = []
        buffered = [*buffered, remainder]
        buffered_bytes = cumulative_bytes[-1] % _RUN_BYTES
    if any(map(len, buffered)):
        yield pa.Table.from_batches(buffered).combine_chunks().to_batches()[0]


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a group code for each key, and the index of one representative row per group."""
    codes, uniques = pd.factorize(keys.view(np.uint64) * _MULTIPLIER)
    representatives = np.empty(len(uniques), np.int64)
    representatives[codes] = np.arange(len(codes))
    return codes, representatives


def _sums(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(codes, values).astype(np.int64)


def _common_value_per_group(
    values: np.ndarray, codes: np.ndarray, representatives: np.ndarray
) -> np.ndarray:
    """Return the value shared by all rows of each group, or -1 if they differ."""
    return np.where(
        _sums(codes, values != values[representatives][codes]),
        -1,
        values[representatives],
    )


def _group_sorted_values(
    sorted_keys: np.ndarray, values: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct keys and the list of values for each key."""
    group_starts = np.flatnonzero(np.diff(sorted_keys, prepend=-1))
    return sorted_keys[group_starts], pa.ListArray.from_arrays(
        np.append(group_starts, len(values)), values
    )
