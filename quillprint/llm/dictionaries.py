"""Binary text classification by comparing compressed sizes under two zstandard dictionaries.

Two classes of text in the same language share nearly all their byte sequences. Dictionaries trained
on the full texts differ mostly by noise, which outweighs the few bytes saved by a discriminative
word. Each dictionary is therefore trained only on the passages that are rare in the other class.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import zstandard

# Below 64 bytes zstandard stores literals raw, so only matches affect a window's compressed size.
WINDOW_BYTES = 60
STRIDE_BYTES = 48

_MIN_MATCH_BYTES = 6
# Minimum G statistic and frequency ratio for an n-gram of _MIN_MATCH_BYTES to be discriminative.
_MIN_EVIDENCE = 15.0
_MIN_RATIO = 5.0
# A window that compresses too little is stored raw. This padding makes every window compressible.
_TAIL_PADDING = b"\x01" * 24
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_WORD_PATTERN = re.compile(f"[^{re.escape(_SEPARATORS.decode())}]+")


@dataclass(frozen=True)
class DictionaryPair:
    """Compression dictionaries for toxic and ordinary text."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(
        cls, toxic: Sequence[str], ordinary: Sequence[str], size: int
    ) -> "DictionaryPair":
        """Train two dictionaries of at most ``size`` bytes."""
        corpora = [
            [_normalize_text(text) for text in texts] for texts in (toxic, ordinary)
        ]
        counts = [_count_texts_per_ngram(texts) for texts in corpora]
        discriminative = (
            _select_discriminative_ngrams(*target, *other)
            for target, other in (counts, counts[::-1])
        )
        return cls(
            *(
                _train(texts, ngrams, size)
                for texts, ngrams in zip(corpora, discriminative)
            )
        )

    def gains(self, text: str) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary over the ordinary one."""
        compress_toxic, compress_ordinary = self._compressors
        content = _normalize_text(text)
        stop = (
            max(len(content) - WINDOW_BYTES + STRIDE_BYTES, 1) if content.strip() else 0
        )
        windows = (
            content[start : start + WINDOW_BYTES] + _TAIL_PADDING
            for start in range(0, stop, STRIDE_BYTES)
        )
        return np.fromiter(
            (
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in windows
            ),
            int,
        )

    def passages(self, text: str, min_gain: int) -> list[tuple[int, int]]:
        """Return the word-aligned span in ``text`` of each window that reaches ``min_gain``."""
        starts = np.flatnonzero(self.gains(text) >= min_gain) * STRIDE_BYTES
        if not len(starts):
            return []
        word_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        space_offsets = np.flatnonzero(
            np.frombuffer(_normalize_text(text), np.uint8) == ord(" ")
        )
        first_words = np.searchsorted(space_offsets, starts, "right") - 1
        last_words = np.searchsorted(space_offsets[:-1], starts + WINDOW_BYTES - 1) - 1
        return [
            (word_spans[first][0], word_spans[last][1])
            for first, last in zip(first_words, last_words)
        ]

    @cached_property
    def _compressors(self) -> tuple:
        return (
            _build_compressor(self.toxic).compress,
            _build_compressor(self.ordinary).compress,
        )


def _normalize_text(text: str) -> bytes:
    """Lowercase the text and join its words with single spaces, adding a space at each end."""
    return b" %b " % b" ".join(
        text.lower().encode().translate(_SEPARATORS_TO_SPACES).split()
    )


def _extract_ngrams(content: bytes) -> np.ndarray:
    n_ngrams = max(len(content) - _MIN_MATCH_BYTES + 1, 0)
    return np.ndarray(n_ngrams, "<i8", content + bytes(8), strides=(1,)) & (
        256**_MIN_MATCH_BYTES - 1
    )


def _count_texts_per_ngram(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted n-grams and document frequencies. A leading sentinel keeps both non-empty."""
    distinct_ngrams = [np.unique(_extract_ngrams(text)) for text in texts]
    return np.unique(np.concatenate([[-1], *distinct_ngrams]), return_counts=True)


def _select_discriminative_ngrams(
    ngrams: np.ndarray,
    counts: np.ndarray,
    other_ngrams: np.ndarray,
    other_counts: np.ndarray,
) -> np.ndarray:
    indices, is_shared = _lookup_sorted(ngrams, other_ngrams)
    aligned_counts = np.where(is_shared, other_counts[indices], 0)
    prior = counts.sum() / (counts.sum() + other_counts.sum())
    g_statistic = 2 * counts * np.log(counts / (counts + aligned_counts) / prior)
    g_statistic += (
        2
        * aligned_counts
        * np.log(
            np.maximum(aligned_counts, 1) / (counts + aligned_counts) / (1 - prior)
        )
    )
    is_overrepresented = counts / prior >= _MIN_RATIO * aligned_counts / (1 - prior)
    return ngrams[(ngrams < 0) | (is_overrepresented & (g_statistic >= _MIN_EVIDENCE))]


def _lookup_sorted(
    values: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(sorted_keys, values).clip(max=len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == values


def _train(texts: list[bytes], discriminative_ngrams: np.ndarray, size: int) -> bytes:
    passage_counts = Counter()
    for text in texts:
        _, is_discriminative = _lookup_sorted(
            _extract_ngrams(text), discriminative_ngrams
        )
        spans = np.flatnonzero(
            np.diff(is_discriminative, prepend=False, append=False)
        ).reshape(-1, 2)
        passage_counts.update(
            text[start : end + _MIN_MATCH_BYTES - 1] + b"\n" for start, end in spans
        )
    samples = [passage for passage, _ in passage_counts.most_common()]
    try:
        dictionary = zstandard.train_dictionary(
            size, samples, k=1024, d=8, split_point=1
        )
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to concatenating the passages.
        return b"".join(samples)[:size]
    # Keep only complete passages: fragments spliced at segment boundaries could form ordinary text.
    return b"".join(
        line
        for line in dictionary.as_bytes().splitlines(True)
        if line in passage_counts
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=_MIN_MATCH_BYTES,
        window_log=20,
        hash_log=16,
        chain_log=16,
        search_log=4,
    )
    # Load as raw content so that literals and matches have the same cost under both dictionaries.
    dictionary = zstandard.ZstdCompressionDict(
        content + b"\n" * 8, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
