"""Multinomial naive Bayes over the words of an author's texts.

A model is a DataFrame with one row per ``term`` and an array of ``(task, label, weight)``, so the
vocabulary is never collected to the driver. A *task* is one classification problem: the full type,
or the letter on one axis. Weights are fixed-point log-odds in millionths.
"""

from pyspark.sql import DataFrame

from quillprint.functions import named_columns
from quillprint.functions.labels import AXES, axis_letter
from quillprint.functions.numbers import exact
from quillprint.functions.text import tokenize
from quillprint.functions.vectors import string_array
from quillprint.operators.skew import (
    broadcast_if_small,
    first_per_group,
    look_up_wide_rows,
)
from quillprint.session import materialize

# Pseudocount added to a term's observed and expected counts, so that rare terms have little effect.
SMOOTHING = 4

_MICRO = 10**6
# Sentinel term that every author has exactly once; its weight is the label's prior.
_PRIOR_TERM = "''"
_TERM = """CASE
    WHEN startswith(token, 'http') AND contains(token, '://') THEN '<link>'
    WHEN startswith(token, '@') THEN '<mention>'
    WHEN left(token, 1) BETWEEN '0' AND '9' THEN '<number>'
    ELSE lower(token) END"""


def term_counts(texts: DataFrame) -> DataFrame:
    """Count the ``uses`` of each ``term`` in ``text``, grouped by all other columns."""
    keys = [name for name in texts.columns if name != "text"]
    tokens = f"explode(array_append({tokenize('text')}, {_PRIOR_TERM})) AS token"
    return (
        texts.selectExpr(*keys, tokens)
        .selectExpr(*keys, f"{_TERM} AS term")
        .groupBy(*keys, "term")
        .agg(*named_columns(uses=f"if(term = {_PRIOR_TERM}, 1, count(*))"))
    )


def fit_types(counts: DataFrame) -> DataFrame:
    """Fit a model of the full label on ``term_counts`` grouped by ``user_id`` and ``mbti``."""
    return _fit(
        _count_terms_by_label(counts).selectExpr("'type' AS task", "mbti AS label", "*")
    )


def fit_axes(counts: DataFrame) -> DataFrame:
    """Fit a model of each axis's letter on the ``term_counts`` of authors with a standard type."""
    per_axis = _count_terms_by_label(counts).selectExpr(
        "*", f"explode({string_array(AXES)}) AS task"
    )
    return _fit(per_axis.selectExpr("*", f"{axis_letter('mbti', 'task')} AS label"))


def predict_types(counts: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each author's most likely label, or the majority label if no term is known."""
    top_scores = first_per_group(
        _compute_scores(counts, model), ["user_id"], "score DESC, label"
    )
    return top_scores.selectExpr("user_id", "mbti AS gold", "label AS prediction")


def predict_axes(counts: DataFrame, model: DataFrame) -> DataFrame:
    """Return the ``gold_letter`` and the first letter's ``probability`` per author and axis."""
    return (
        _compute_scores(counts, model)
        .groupBy("user_id", "mbti", "task")
        .agg(
            *named_columns(
                first="max(if(label = left(task, 1), score, NULL))",
                second="max(if(label = right(task, 1), score, NULL))",
            )
        )
        .selectExpr(
            "user_id",
            "task AS axis",
            f"{axis_letter('mbti', 'task')} AS gold_letter",
            f"coalesce(1 / (1 + exp((second - first) / {_MICRO})), double(second IS NULL))"
            " AS probability",
        )
    )


def _count_terms_by_label(counts: DataFrame) -> DataFrame:
    return counts.groupBy("mbti", "term").agg(
        *named_columns(uses="sum(uses)", authors="count(*)")
    )


def _fit(examples: DataFrame) -> DataFrame:
    """Weight each term by its lift: the ratio of its observed to its expected count per label."""
    counts = materialize(
        examples.groupBy("task", "label", "term").agg(
            *named_columns(uses="sum(uses)", authors="sum(authors)")
        )
    )
    label_totals = materialize(
        counts.groupBy("task", "label")
        .agg(*named_columns(written="sum(uses)"))
        .groupBy("task")
        .agg(
            *named_columns(
                labels="collect_list(struct(label, written))",
                all_written="sum(written)",
            )
        )
    )
    vocabulary = materialize(
        counts.filter(f"term != {_PRIOR_TERM}")
        .groupBy("task", "term")
        .agg(
            *named_columns(
                by_label="map_from_entries(collect_list(struct(label, uses)))",
                all_uses="sum(uses)",
            )
        )
    )
    observed = "nvl(by_label[label], 0)"
    expected = "all_uses * (written / all_written)"
    lifts = (
        vocabulary.join(broadcast_if_small(label_totals), "task")
        .selectExpr("*", "inline(labels)")
        .selectExpr(
            "*", f"({observed} + {SMOOTHING}) / ({expected} + {SMOOTHING}) AS lift"
        )
    )
    # Normalise by the mean lift so that each label's term probabilities sum to 1.
    mean_lift = f"double(sum({exact(f'all_uses * lift * {_MICRO}')})) / sum(all_uses) / {_MICRO}"
    means = materialize(
        lifts.groupBy("task", "label").agg(*named_columns(mean_lift=mean_lift))
    )
    terms = lifts.join(broadcast_if_small(means), ["task", "label"])
    priors = counts.filter(f"term = {_PRIOR_TERM}")
    weights = _compute_log_odds_weights(terms, "lift / mean_lift").union(
        _compute_log_odds_weights(priors, "authors")
    )
    weights_array = "sort_array(collect_list(struct(task, label, weight)))"
    return weights.groupBy("term").agg(*named_columns(weights=weights_array))


def _compute_log_odds_weights(rows: DataFrame, odds: str) -> DataFrame:
    return rows.selectExpr(
        "task", "label", "term", f"bigint(ln({odds}) * {_MICRO}) AS weight"
    )


def _compute_scores(counts: DataFrame, model: DataFrame) -> DataFrame:
    return (
        look_up_wide_rows(counts, model, "term", "user_id")
        .selectExpr("user_id", "mbti", "uses", "inline(weights)")
        .groupBy("user_id", "mbti", "task", "label")
        .agg(*named_columns(score="sum(uses * weight)"))
    )
