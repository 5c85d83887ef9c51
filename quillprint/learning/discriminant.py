"""Linear discriminant analysis (LDA) on log-transformed author features.

Unlike the centroid distance, LDA accounts for feature variances and correlations.
One pass collects the sufficient statistics: per-label sums and sums of pairwise products.
A model is a DataFrame of ``label``, coefficient ``vector`` and ``bias``.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from quillprint.columns import FEATURES
from quillprint.errors import InputError
from quillprint.functions import let, named_columns
from quillprint.functions.labels import AXES, axis_letter
from quillprint.functions.numbers import exact, feature_vector
from quillprint.functions.vectors import collect_by_position, dot
from quillprint.operators.nearest import Centroids
from quillprint.session import create_local_table

# Regularization for small classes and samples: PRIOR_AUTHORS is the pseudo-count that shrinks class
# means towards the global mean; RIDGE is the fraction of each variance added to the covariance.
PRIOR_AUTHORS = 3
RIDGE = 0.02

_FIXED_POINT_SCALE = 10**6
_LOG_FEATURES = f"transform({feature_vector(FEATURES)}, x -> signum(x) * log1p(abs(x)))"
_NEGATED_SCORE = f"-({dot('point', 'centroid.vector')} + centroid.bias)"
_MODEL_SCHEMA = "label string, vector array<double>, bias double"


@dataclass(frozen=True)
class _Moments:
    labels: list[str]
    counts: np.ndarray
    sums: np.ndarray
    products: np.ndarray

    def merged(self, class_masks: dict[str, list[bool]]) -> "_Moments":
        """Aggregate the moments into coarser classes, each given as a boolean mask over labels."""
        membership = np.array(list(class_masks.values()), float)
        return _Moments(
            list(class_masks),
            membership @ self.counts,
            membership @ self.sums,
            self.products,
        )

    def discriminants(self) -> tuple[np.ndarray, np.ndarray]:
        """Compute the coefficients and bias for each label."""
        counts, sums = self.counts, self.sums
        total_count = counts.sum()
        global_mean = sums.sum(axis=0) / total_count
        means = (sums + PRIOR_AUTHORS * global_mean) / (counts[:, None] + PRIOR_AUTHORS)
        pooled_covariance = (
            self.products - sums.T @ (sums / np.maximum(counts, 1)[:, None])
        ) / total_count
        variances = np.diag(self.products) / total_count - global_mean**2
        coefficients = np.linalg.solve(
            pooled_covariance + np.diag(RIDGE * variances + 1e-6), means.T
        ).T
        return (
            coefficients,
            np.log(counts + 0.5) - (coefficients * means).sum(axis=1) / 2,
        )


def fit_types(authors: DataFrame) -> DataFrame:
    """Fit one discriminant per ``mbti`` label in the training data."""
    moments = _compute_moments(authors)
    coefficients, biases = moments.discriminants()
    return _model(authors.sparkSession, moments.labels, coefficients, biases)


def predict_types(authors: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each labelled author's most likely label, with its probability as ``confidence``."""
    return (
        _score_authors(authors, model)
        .groupBy("user_id", "gold")
        .agg(
            *named_columns(
                prediction="min_by(label, place)",
                confidence="1 / sum(exp(least - distance))",
            )
        )
    )


def fit_axes(authors: DataFrame) -> DataFrame:
    """Fit the log-odds of each axis's first letter. Authors must have a standard type."""
    moments = _compute_moments(authors)
    coefficients, biases = [], []
    for axis_index, axis in enumerate(AXES):
        class_masks = {
            letter: [label[axis_index] == letter for label in moments.labels]
            for letter in axis
        }
        (first_coef, second_coef), (first_bias, second_bias) = moments.merged(
            class_masks
        ).discriminants()
        coefficients.append(first_coef - second_coef)
        biases.append(first_bias - second_bias)
    return _model(
        authors.sparkSession, list(AXES), np.array(coefficients), np.array(biases)
    )


def predict_axes(authors: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``gold_letter`` and the first letter's probability per labelled author and axis."""
    return _score_authors(authors, model).selectExpr(
        "user_id",
        "label AS axis",
        f"{axis_letter('gold', 'label')} AS gold_letter",
        "1 / (1 + exp(distance)) AS probability",
    )


def _score_authors(authors: DataFrame, model: DataFrame) -> DataFrame:
    points = authors.selectExpr("user_id", "mbti AS gold", f"{_LOG_FEATURES} AS vector")
    return Centroids(model).ranked(points, ["user_id", "gold"], _NEGATED_SCORE)


def _compute_moments(authors: DataFrame) -> _Moments:
    # Each author emits two rows: a count of 1 plus their features, keyed by their label, and the
    # flattened outer product of their features, keyed by a null label.
    contributions = let(
        "z",
        f"transform({_LOG_FEATURES}, x -> bigint(rint(x * {_FIXED_POINT_SCALE})))",
        """array(
            named_struct('label', mbti, 'cells', array_prepend(z, 1L)),
            named_struct('label', NULL, 'cells',
                         flatten(transform(z, a -> transform(z, b -> a * b)))))""",
    )
    totals_df = (
        authors.selectExpr(f"inline({contributions})")
        .selectExpr("label", "posexplode(cells) AS (position, cell)")
        .groupBy("label", "position")
        .agg(*named_columns(total=f"double(sum({exact('cell')}))"))
        .groupBy("label")
        .agg(*named_columns(totals=collect_by_position("total")))
    )
    totals = dict(totals_df.collect())
    if not totals:
        raise InputError("There is no author to train on.")
    products = np.reshape(totals.pop(None), (len(FEATURES), -1)) / _FIXED_POINT_SCALE**2
    labels = sorted(totals)
    label_totals = np.array([totals[label] for label in labels])
    return _Moments(
        labels, label_totals[:, 0], label_totals[:, 1:] / _FIXED_POINT_SCALE, products
    )


def _model(
    spark: SparkSession, labels: list[str], coefficients: np.ndarray, biases: np.ndarray
) -> DataFrame:
    rows = [
        {"label": label, "vector": vector, "bias": bias}
        for label, vector, bias in zip(
            labels, coefficients.tolist(), biases.tolist(), strict=True
        )
    ]
    return create_local_table(spark, rows, _MODEL_SCHEMA)
