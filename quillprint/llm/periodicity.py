"""Detection and collapsing of runs: consecutive repetitions of a word sequence of any length.

A text's word ids are compressed into a grammar of binary rules. Every run has a lowest rule that
fully contains it, where it crosses the boundary between the rule's two halves. These crossing runs
are computed once per rule, then offset to each occurrence of the rule and merged into maximal
intervals. Texts are processed independently, so no shuffle is required.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, count, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, struct
from pyspark.sql.pandas.types import from_arrow_type

from quillprint.errors import InputError
from quillprint.llm import spans
from quillprint.llm.batches import set_default_arrow_batch_size
from quillprint.llm.documents import TEXT, restore_passthrough_columns
from quillprint.llm.grammar import Pair, re_pair


class Run(NamedTuple):
    """A span of ``length`` words from word index ``start`` that repeats every ``period`` words."""

    start: int
    length: int
    period: int


class RunThreshold(NamedTuple):
    """The minimum length in words and number of full periods for a run to be reported."""

    min_words: int = 6
    min_repeats: int = 4


_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "runs": pa.list_(pa.struct(dict.fromkeys(Run._fields, pa.int64()))),
        "collapsed": pa.binary(),
    }
)
_WORD_PATTERN = re.compile(r"\S+", re.ASCII)


def collapse_runs(
    docs: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Add ``n_words``, ``runs`` and the ``collapsed`` text for each ``text``.

    Words are split on ASCII whitespace and compared exactly. Each run is maximal, is reported with
    its smallest period, and may overlap others; runs are sorted by start, then period. The collapsed
    text drops the words after each run's first period and joins the rest with single spaces.

    A null or empty text has no words. Text and period lengths are unlimited, and a task's memory
    use scales with its longest text. Duplicate rows get identical results, and empty input produces
    empty output. Other columns pass through unless an output column has the same name.
    """
    _validate_threshold(threshold)
    set_default_arrow_batch_size(docs.sparkSession)

    def analyse_text(text: pa.Scalar) -> tuple[int, list[Run], bytes]:
        words = text.as_py().split()
        runs = find_runs(list(map({}.setdefault, words, count())), threshold)
        return len(words), runs, b" ".join(_drop_repeated_words(words, runs))

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def analyse_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(analyse_text, texts)), _RESULT_TYPE)

    # Mark as nondeterministic so a filter on the result does not make the optimiser run the UDF twice.
    analysis = analyse_batch.asNondeterministic()(expr(f"binary({TEXT})"))
    results = docs.select(struct("*").alias("own"), analysis.alias("found")).selectExpr(
        "own", "found.n_words", "found.runs", "string(found.collapsed) AS collapsed"
    )
    return restore_passthrough_columns(results, *_RESULT_TYPE.names)


def trim_runs(docs: DataFrame, threshold: RunThreshold = RunThreshold()) -> DataFrame:
    """Add the ``spans`` of the words that ``collapse_runs`` drops, and the ``trimmed`` text.

    Each span includes the whitespace before its first word. All other whitespace is preserved,
    including line breaks and indentation, so a text without runs is unchanged. Edge cases and other
    columns are handled as in ``collapse_runs``.
    """
    _validate_threshold(threshold)

    def find_repeated_spans(text: str) -> Iterator[spans.Span]:
        ids = list(map({}.setdefault, _WORD_PATTERN.findall(text), count()))
        if runs := find_runs(ids, threshold):
            word_ends = [word.end() for word in _WORD_PATTERN.finditer(text)]
            for start, length, period in runs:
                yield word_ends[start + period - 1], word_ends[start + length - 1]

    return spans.replace(docs, find_repeated_spans, "", "trimmed")


def find_runs(ids: list[int], threshold: RunThreshold) -> list[Run]:
    """Find the runs in a sequence of ids. Every id must be less than the sequence length."""
    pair_counts = Counter(pairwise(ids))
    rules, sequence = re_pair(ids, pair_counts)
    derivation = _Derivation(ids, rules, threshold)
    # Every adjacent pair in a run recurs once per period, so it is safe to split at rarer pairs.
    segments, start, end = [], 0, 0
    segment: list[int] = []
    for symbol in sequence:
        segment.append(symbol)
        end += derivation.lengths[symbol]
        if (
            end == len(ids)
            or pair_counts[ids[end - 1], ids[end]] < threshold.min_repeats - 1
        ):
            if end - start >= threshold.min_words:
                segments.append((derivation.join(segment), start))
            segment, start = [], end
    return _merge_overlapping_runs(
        run for root in segments for run in derivation.runs(*root)
    )


class _Derivation:
    """The grammar of one text, with each rule's expanded length and cached crossing runs."""

    def __init__(self, ids: list[int], rules: dict[int, Pair], threshold: RunThreshold):
        self.lengths = [1] * len(ids)
        self._ids, self._threshold = ids, threshold
        self._rules: dict[int, Pair] = {}
        self._crossing: dict[int, list[Run]] = {}
        for left, right in rules.values():
            self._add_rule(left, right)

    def join(self, symbols: list[int]) -> int:
        """Combine ``symbols`` into a balanced tree of new rules and return its root symbol."""
        while len(symbols) > 1:
            pairs = batched(symbols, 2)
            symbols = [
                self._add_rule(*pair) if len(pair) == 2 else pair[0] for pair in pairs
            ]
        return symbols[0]

    def runs(self, root: int, offset: int) -> Iterator[Run]:
        """Yield the crossing runs of every rule occurrence in the derivation tree of ``root``."""
        stack = [(root, offset)]
        while stack:
            symbol, start = stack.pop()
            if (
                symbol not in self._rules
                or self.lengths[symbol] < self._threshold.min_words
            ):
                continue
            left, right = self._rules[symbol]
            middle = start + self.lengths[left]
            end = start + self.lengths[symbol]
            if symbol not in self._crossing:
                halves = self._ids[start:middle], self._ids[middle:end]
                self._crossing[symbol] = _find_crossing_runs(*halves, self._threshold)
            for run in self._crossing[symbol]:
                yield Run(start + run.start, run.length, run.period)
            stack += (left, start), (right, middle)

    def _add_rule(self, left: int, right: int) -> int:
        self._rules[len(self.lengths)] = left, right
        self.lengths.append(self.lengths[left] + self.lengths[right])
        return len(self.lengths) - 1


def _validate_threshold(threshold: RunThreshold) -> None:
    if threshold.min_repeats < 2:
        raise InputError("A run must hold its period at least twice.")


def _find_crossing_runs(
    left: list[int], right: list[int], threshold: RunThreshold
) -> list[Run]:
    """Find the runs of ``left + right`` that cross the boundary, in linear time (Main-Lorentz)."""
    max_period = (len(left) + len(right)) // threshold.min_repeats
    reversed_extensions = _find_period_extensions(right[::-1], left[::-1], max_period)
    extensions = [
        (period, backward, forward) for period, forward, backward in reversed_extensions
    ]
    extensions += _find_period_extensions(left, right, max_period)
    min_periods: dict[tuple[int, int], int] = {}
    for period, backward, forward in sorted(extensions):
        if backward + forward >= max(
            threshold.min_words, threshold.min_repeats * period
        ):
            min_periods.setdefault((len(left) - backward, backward + forward), period)
    return [Run(*extent, period) for extent, period in min_periods.items()]


def _find_period_extensions(
    left: list[int], right: list[int], max_period: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (period, backward, forward) lengths for each prefix of ``right`` that repeats into ``left``."""
    max_period = min(max_period, len(right))
    reversed_left = left[::-1]
    periods = range(1, max_period + 1)
    forward = _compute_match_lengths(right, right, periods)
    left_z = _compute_match_lengths(reversed_left, reversed_left, periods[: len(left)])
    backward = _compute_match_lengths(
        right[:max_period][::-1] + reversed_left,
        reversed_left,
        range(max_period),
        left_z,
    )
    return (
        (p, backward[max_period - p], p + forward[p])
        for p in periods
        if backward[max_period - p]
    )


def _compute_match_lengths(
    text: Sequence[int],
    pattern: Sequence[int],
    shifts: range,
    pattern_z: list[int] | None = None,
) -> list[int]:
    """Compute the longest prefix of ``pattern`` matching at each shift of ``text`` (Z algorithm).

    ``pattern_z`` is the Z-array of ``pattern``. It can be omitted when ``text`` equals ``pattern``.
    """
    lengths = [0] * shifts.stop
    pattern_z = lengths if pattern_z is None else pattern_z
    start = end = 0
    for shift in shifts:
        length = min(pattern_z[shift - start], end - shift) if shift < end else 0
        if shift + length >= end:
            limit = min(len(pattern), len(text) - shift)
            while length < limit and pattern[length] == text[shift + length]:
                length += 1
            start, end = shift, shift + length
        lengths[shift] = length
    return lengths


def _merge_overlapping_runs(runs: Iterable[Run]) -> list[Run]:
    """Merge runs that have the same period and overlap by at least one full period."""
    merged: list[Run] = []
    for run in sorted(runs, key=lambda run: (run.period, run.start)):
        last = merged[-1] if merged else None
        if last and last.period == run.period <= last.start + last.length - run.start:
            merged[-1] = last._replace(
                length=max(last.length, run.start + run.length - last.start)
            )
        else:
            merged.append(run)
    return sorted(merged, key=lambda run: (run.start, run.period))


def _drop_repeated_words(words: list[bytes], runs: list[Run]) -> list[bytes]:
    kept_words, cursor = [], 0
    for start, end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        kept_words += words[cursor:start]
        cursor = max(cursor, end)
    return kept_words + words[cursor:]
