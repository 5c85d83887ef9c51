"""Toxicity classification by compression distance.

Each window of a text is compressed with two dictionaries, one trained on toxic text and one on
non-toxic text. A window is flagged if the toxic dictionary saves at least a threshold number of
bytes, and a logistic regression maps the flagged and total window counts to a score. The threshold
and regression are calibrated on all labelled texts, using out-of-fold dictionaries for each text.
Scoring requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit, struct, when

from quillprint.functions import named_columns
from quillprint.llm import spans
from quillprint.llm.batches import Shared, set_default_arrow_batch_size
from quillprint.llm.dictionaries import DictionaryPair
from quillprint.llm.documents import VALID_TEXT, restore_passthrough_columns
from quillprint.operators.skew import first_per_group
from quillprint.session import create_local_table, store
from quillprint.sources.outputs import read_tables, write_tables

FOLDS = 5

_THRESHOLDS = np.arange(1, 13)
# About 4,000 log-scale hash buckets, each covering at most about 1% of the hash space, so that
# some fit within any sample limit at any corpus size.
_STRATUM = "int(64 * log2(abs(double(draw)) + 1))"
_RIDGE = 0.1
_NEWTON_STEPS = 50
_MODEL = "toxic binary, ordinary binary, min_gain int, weights array<double>"


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, the byte gain that flags a window, and logistic regression weights.

    ``weights`` holds the intercept and the coefficients of ``log1p(n_flagged)`` and
    ``log1p(n_windows)``.
    """

    dictionaries: DictionaryPair
    min_gain: int
    weights: list[float]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row table."""
        row = vars(self) | vars(self.dictionaries)
        write_tables(path, model=create_local_table(spark, [row], _MODEL))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load the latest model saved at ``path``."""
        toxic, non_toxic, *calibration = read_tables(spark, path)["model"].first()
        return cls(DictionaryPair(bytes(toxic), bytes(non_toxic)), *calibration)


def fit_toxicity(
    labelled: DataFrame, sample_bytes: int = 6 * 2**20, dictionary_bytes: int = 2**17
) -> ToxicityModel:
    """Fit a model that predicts the ``toxic`` label (0 or false means non-toxic) from ``text``.

    The dictionaries are trained on at most ``sample_bytes`` of whole, distinct texts per class,
    sampled by hash; calibration uses every row. Rows with a null label are ignored. If either class
    is missing, the returned model predicts non-toxic for every text.
    """
    set_default_arrow_batch_size(labelled.sparkSession)
    texts = labelled.selectExpr(
        f"{VALID_TEXT} AS text", "boolean(toxic) AS toxic"
    ).dropna()
    texts = store(
        texts.selectExpr(
            "*", "xxhash64(text) AS draw", "octet_length(text) + 1 AS size"
        ),
        "labels",
    ).withColumn("fold", expr(f"int(pmod(hash(draw), {FOLDS}))"))
    distinct = texts.select("toxic", "draw", "size").distinct()
    strata = sorted(distinct.groupBy("toxic", expr(_STRATUM)).sum("size").collect())
    if len({row.toxic for row in strata}) < 2:
        return ToxicityModel(DictionaryPair(b"", b""), 1, [-np.inf, 0.0, 0.0])
    *fold_pairs, final_pair = _train(
        _sample_by_stratum(texts, strata, sample_bytes), dictionary_bytes
    )
    return ToxicityModel(final_pair, *_calibrate_threshold(texts, fold_pairs))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``n_windows``, ``n_flagged``, ``score`` and ``predicted``, computed from ``text`` alone.

    The score is between 0 and 1, and ``predicted`` is 1 if it is at least 0.5. Text that is null or
    contains only ASCII punctuation and whitespace has no windows and scores 0. Long texts are not
    truncated. Duplicate rows get the same score, and empty input produces empty output. Other
    columns are preserved unless an output column has the same name.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    counts = _window_counts(
        docs.sparkSession, [model.dictionaries], expr(VALID_TEXT), lit(0)
    )
    intercept, flagged_coef, windows_coef = (
        f"double('{weight}')" for weight in model.weights
    )
    logit = f"{intercept} + {flagged_coef} * log1p(n_flagged) + {windows_coef} * log1p(n_windows)"
    scored = (
        docs.select(struct("*").alias("own"), counts.alias("counts"))
        .selectExpr(
            "own", "counts[0] AS n_windows", f"counts[{model.min_gain:d}] AS n_flagged"
        )
        .selectExpr(
            "*", f"if(n_windows = 0, 0D, round(1 / (1 + exp(-({logit}))), 6)) AS score"
        )
        .selectExpr("*", "int(score >= 0.5) AS predicted")
    )
    return restore_passthrough_columns(
        scored, "n_windows", "n_flagged", "score", "predicted"
    )


def mask_toxicity(
    docs: DataFrame, model: ToxicityModel, mask: str = "[...]"
) -> DataFrame:
    """Add the ``spans`` of flagged windows, expanded to word boundaries, and the ``masked`` text.

    Useful for a long text with one toxic passage, which filtering by score would keep or drop as a
    whole. Non-toxic texts also have a few flagged windows. Edge cases and other columns are handled
    as in ``score_toxicity``.
    """
    shared = Shared(docs.sparkSession, model.dictionaries)
    min_gain = model.min_gain
    return spans.replace(
        docs, lambda text: shared.value.passages(text, min_gain), mask, "masked"
    )


def _sample_by_stratum(texts: DataFrame, strata: list[Row], limit: int) -> DataFrame:
    """Sample distinct texts by greedily selecting strata that fit in ``limit`` bytes per class."""
    remaining_bytes = dict.fromkeys([True, False], limit)
    selected_strata = {True: [], False: []}
    for label, stratum, size in strata:
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_strata[label].append(stratum)
    toxic_filter, non_toxic_filter = (
        expr(_STRATUM).isin(ids) for ids in selected_strata.values()
    )
    sampled = texts.filter(when(col("toxic"), toxic_filter).otherwise(non_toxic_filter))
    return first_per_group(sampled, ["toxic", "draw"], "text")


def _train(sample: DataFrame, size: int) -> list[DictionaryPair]:
    """Train one dictionary pair per held-out fold, followed by a final pair on the full sample."""

    def train_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("draw")
        is_toxic = table["toxic"].to_numpy()
        texts_by_class = (
            table["text"].filter(mask).to_pylist() for mask in (is_toxic, ~is_toxic)
        )
        pair = DictionaryPair.train(*texts_by_class, size)
        return pa.table(
            {
                "left_out": table["left_out"][:1],
                "toxic": [pair.toxic],
                "ordinary": [pair.ordinary],
            }
        )

    trained = (
        sample.selectExpr("text", "toxic", "draw", "fold")
        .withColumn(
            "left_out", expr(f"explode(array_remove(sequence(0, {FOLDS}), fold))")
        )
        .repartitionById(FOLDS + 1, "left_out")
        .groupBy("left_out")
        .applyInArrow(train_pair, "left_out int, toxic binary, ordinary binary")
    )
    pairs = {
        fold: DictionaryPair(*map(bytes, pair)) for fold, *pair in trained.collect()
    }
    return [pairs.get(fold, DictionaryPair(b"", b"")) for fold in range(FOLDS + 1)]


def _calibrate_threshold(
    texts: DataFrame, pairs: Sequence[DictionaryPair]
) -> tuple[int, list[float]]:
    """Return the gain threshold with the lowest log loss, and its logistic regression weights.

    Window counts are binned on a log scale, so the collected histogram stays small at any corpus
    size.
    """
    counts = _window_counts(texts.sparkSession, pairs, col("text"), col("fold"))
    bins = named_columns(
        flagged="round(log1p(n_flagged), 1)", windows="round(log1p(n_windows), 1)"
    )
    histogram = (
        texts.select("toxic", counts.alias("counts"))
        .selectExpr(
            "toxic", "counts[0] AS n_windows", "posexplode(counts) AS (gain, n_flagged)"
        )
        .filter("gain > 0")
        .groupBy("gain", "toxic", *bins)
        .count()
    )
    rows = np.array(sorted(histogram.collect()), float)
    fits = [
        (*_fit_logistic_regression(*rows[rows[:, 0] == gain, 1:].T), int(gain))
        for gain in _THRESHOLDS
    ]
    _, weights, min_gain = min(fits)
    return min_gain, weights


def _fit_logistic_regression(
    labels: np.ndarray, flagged: np.ndarray, windows: np.ndarray, counts: np.ndarray
) -> tuple[float, list[float]]:
    """Fit a ridge logistic regression with damped Newton steps; return its log loss and weights."""
    features = np.column_stack([np.ones_like(flagged), flagged, windows])
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (counts * (labels - probabilities)) - _RIDGE * weights
        hessian = features.T * (counts * probabilities * (1 - probabilities)) @ features
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
        weights += step / max(np.abs(step).max() / 2, 1)
    return (
        counts @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights)),
        weights.tolist(),
    )


def _window_counts(
    spark: SparkSession, pairs: Sequence[DictionaryPair], text: Column, pair: Column
) -> Column:
    """Return an array column: index 0 counts all windows, index n those gaining n bytes or more."""
    shared = Shared(spark, pairs)

    def count_by_threshold(gains: np.ndarray) -> list[int]:
        return [len(gains), *(gains[:, None] >= _THRESHOLDS).sum(axis=0).tolist()]

    @arrow_udf("array<long>")
    def count_windows_udf(texts: pa.Array, pair_indices: pa.Array) -> pa.Array:
        gains = (
            shared.value[i].gains(text.as_py())
            for text, i in zip(texts, pair_indices.to_pylist())
        )
        return pa.array(list(map(count_by_threshold, gains)), pa.list_(pa.int64()))

    # Mark as nondeterministic so that filter pushdown does not evaluate the UDF twice.
    return count_windows_udf.asNondeterministic()(text, pair)
