"""Quality filters, run as a cascade that short-circuits on the first rule to reject a document.

Each rule's cost and rejections are profiled on a sample. The rules are then ordered by rejections
per unit of cost, so that cheap, selective rules reduce the input to expensive ones. The order
affects only how early a document is rejected, never whether it is. Rules are evaluated as row-level
SQL expressions, so applying them needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, isnull, lit, when

from quillprint.functions import let
from quillprint.llm.documents import (
    pack_passthrough_columns,
    restore_passthrough_columns,
)
from quillprint.llm.expressions import WORD_PATTERN, words


def _count(pattern: str) -> str:
    return f"regexp_count(text, r'{pattern}')"


def _count_repeated_words() -> str:
    """Return SQL counting the words in repeated trigrams; sorting makes duplicates adjacent."""
    trigrams = """sort_array(transform(
        sequence(0, size(tokens) - 3),
        at -> named_struct('key', xxhash64(tokens[at], tokens[at + 1], tokens[at + 2]), 'at', at)))
    """
    starts = """filter(windows, (one, rank) ->
        one.key = get(windows, rank - 1).key OR one.key = get(windows, rank + 1).key).at"""
    n_covered = f"size(array_distinct(flatten(transform({starts}, at -> array(at, at + 1, at + 2)))))"
    n_repeated = f"IF(size(tokens) < 4, 0, {let('windows', trigrams, n_covered)})"
    return let("tokens", words("text"), n_repeated)


_NON_BLANK_LINES = rf"filter(split(text, '\n'), line -> line RLIKE r'{WORD_PATTERN}')"

METRICS = {
    "n_words": f"size({words('text')})",
    "word_chars": f"length(concat_ws('', {words('text')}))",
    "n_symbols": _count("[#*$%&|<>]"),
    "n_capitals": _count(r"\p{Lu}"),
    "n_digits": _count("[0-9]"),
    "n_exclamations": "(octet_length(text) - octet_length(replace(text, '!')))",
    "n_lines": f"size({_NON_BLANK_LINES})",
    "n_dup_lines": let(
        "lines", _NON_BLANK_LINES, "size(lines) - size(array_distinct(lines))"
    ),
    "n_repeat_words": _count_repeated_words(),
}


@dataclass(frozen=True)
class QualityRule:
    """A SQL predicate that ``rejects`` a ``text``. ``{name}`` placeholders refer to ``METRICS``."""

    name: str
    rejects: str

    def condition(self, precomputed: Sequence[str] = ()) -> str:
        """Return the expanded SQL predicate, reading ``precomputed`` metrics from their columns."""
        return self.rejects.format_map(METRICS | {name: name for name in precomputed})


BASE_RULES = (
    QualityRule("too_short", "{n_words} < 50"),
    QualityRule("repetitive", "{n_repeat_words} > 0.5 * {n_words}"),
)
RULES = (
    *BASE_RULES,
    QualityRule("symbols", "{n_symbols} > 0.2 * {n_words}"),
    QualityRule("exclamations", "{n_exclamations} > 0.3 * {n_words}"),
    QualityRule("capitals", "{n_capitals} > 0.5 * {word_chars}"),
    QualityRule("digits", "{n_digits} > 0.5 * {word_chars}"),
    QualityRule(
        "word_length", "try_divide({word_chars}, {n_words}) NOT BETWEEN 2 AND 15"
    ),
    QualityRule("repeated_lines", "{n_dup_lines} > 0.5 * {n_lines}"),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule in the cascade, with its mean cost and rejection rate on the sampled documents that
    reach it."""

    rule: QualityRule
    nanoseconds: float
    rejection_rate: float


def screen(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Evaluate the quality rules on each document.

    Adds the metrics named in ``report``, ``kept`` and ``rejected_by`` to every row. ``rejected_by``
    is the first rule in the cascade to reject the row, so it can vary between runs if several rules
    would. Reported metrics are computed for all rows and reused by the rules; other metrics are
    computed only for rows that reach a rule that needs them.

    Null texts become empty, and a predicate that evaluates to null does not reject. Rows are
    evaluated independently, including duplicates and rows with null ids. Texts are never truncated.
    Other columns are passed through unless an output column has the same name. Empty input gives
    empty output.
    """
    rejection_reasons = [
        when(expr(step.rule.condition(report)), step.rule.name)
        for step in plan_cascade(docs, rules, report, sample_size)
    ]
    evaluated = (
        _with_metrics(docs, report)
        .withColumn(
            "rejected_by", coalesce(*rejection_reasons, lit(None).cast("string"))
        )
        .withColumn("kept", isnull("rejected_by"))
    )
    return restore_passthrough_columns(
        evaluated, "text", *report, "rejected_by", "kept"
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str] = (),
    sample_size: int = 2000,
) -> list[CascadeStep]:
    """Order the rules by profiling them on about ``sample_size`` documents.

    Each step greedily picks the rule with the most rejections per unit of cost among the documents
    that passed the earlier rules, so redundant rules rank lower. Ties are broken by cost and then
    by input order.
    """
    outcomes = _profile_rules(docs, rules, report, sample_size) if rules else []
    pending, cascade = list(range(len(rules))), []
    while pending:
        n_remaining_docs = max(sum(outcome.n for outcome in outcomes), 1)
        steps = {
            index: CascadeStep(
                rules[index],
                max(
                    sum(outcome.nanoseconds[index] for outcome in outcomes)
                    / n_remaining_docs,
                    1,
                ),
                sum(outcome.n for outcome in outcomes if outcome.rejected[index])
                / n_remaining_docs,
            )
            for index in pending
        }
        best = min(pending, key=lambda index: _step_sort_key(steps[index]))
        cascade.append(steps[best])
        pending.remove(best)
        outcomes = [outcome for outcome in outcomes if not outcome.rejected[best]]
    return cascade


def _step_sort_key(step: CascadeStep) -> tuple[float, float]:
    return -step.rejection_rate / step.nanoseconds, step.nanoseconds


def _profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str],
    sample_size: int,
) -> list:
    """Return the sample's row count and per-rule runtime for each combination of rule results."""
    sample = docs.sample(min(sample_size / max(docs.count(), 1), 1.0), seed=0)
    nano_time = "CAST(reflect('java.lang.System', 'nanoTime') AS long)"
    timed_rules = [
        let(
            "started",
            nano_time,
            f"named_struct('rejected', {rule.condition(report)}, 'took', {nano_time} - started)",
        )
        for rule in rules
    ]
    durations = [F.sum(col("trials")[index]["took"]) for index in range(len(rules))]
    return (
        _with_metrics(sample, report)
        .selectExpr(f"array({', '.join(timed_rules)}) AS trials")
        .groupBy("trials.rejected")
        .agg(count("*").alias("n"), array(*durations).alias("nanoseconds"))
        .collect()
    )


def _with_metrics(docs: DataFrame, report: Sequence[str]) -> DataFrame:
    columns = [f"CAST({METRICS[name]} AS long) AS {name}" for name in report]
    return pack_passthrough_columns(docs).selectExpr(
        "document.doc_id", "text", "own", *columns
    )
