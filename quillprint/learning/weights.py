"""Learn per-feature distance weights that improve nearest-centroid accuracy.

Label probabilities are modelled as a softmax over the negative weighted distances to the centroids.
The training log-likelihood is then concave in the weights and is maximised with Newton's method,
using one pass over the authors per step. A step that does not reduce the loss is halved.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quillprint.columns import FEATURES
from quillprint.functions import named_columns
from quillprint.functions.numbers import exact, feature_vector
from quillprint.operators.diagnostics import compute_feature_stddevs

RIDGE = 3.0
# Fitting stops when a step's expected log-likelihood gain per author falls below this value.
TOLERANCE = 1e-6

_FIXED_POINT_SCALE = 10**7
_CELLS_PER_SLICE = 2**22


def fit_weights(training: DataFrame, model: DataFrame) -> dict[str, float]:
    """Return non-negative feature weights summing to 1 for a ``model`` fitted on ``training``."""
    stddevs = np.array(list(compute_feature_stddevs(training).values()))
    scales = np.where(stddevs > 0, stddevs, np.inf)
    means = dict(model.selectExpr("mbti", feature_vector(FEATURES)).collect())
    points = training.selectExpr("mbti", f"{feature_vector(FEATURES)} AS vector")
    min_gain = TOLERANCE * training.count()

    def compute_newton_step(weights: np.ndarray) -> tuple[float, np.ndarray, float]:
        loss, gradient, hessian = _compute_loss_and_derivatives(
            points, means, scales, weights
        )
        regularised_hessian = hessian + RIDGE * np.eye(len(weights))
        step = (
            _solve_non_negative(regularised_hessian, hessian @ weights - gradient)
            - weights
        )
        return (
            loss + RIDGE * weights @ weights / 2,
            step,
            -(gradient + RIDGE * weights) @ step,
        )

    weights = np.zeros(len(FEATURES))
    loss, step, expected_gain = compute_newton_step(weights)
    while expected_gain > min_gain:
        trial = compute_newton_step(weights + step)
        if trial[0] < loss:
            weights, (loss, step, expected_gain) = weights + step, trial
        else:
            step, expected_gain = step / 2, expected_gain / 2
    unscaled = weights / scales if weights.any() else np.ones(len(FEATURES))
    return dict(zip(FEATURES, (unscaled / unscaled.sum()).tolist(), strict=True))


def _compute_loss_and_derivatives(
    points: DataFrame,
    means: dict[str, list[float]],
    scales: np.ndarray,
    weights: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood, its gradient and its Hessian, summed over all authors."""
    labels = sorted(means)
    centroids = np.array([means[label] for label in labels])
    n_features = len(weights)
    slice_rows = max(1, _CELLS_PER_SLICE // (centroids.size + n_features**2))

    def sum_slice(rows: pa.RecordBatch) -> np.ndarray:
        vectors = rows["vector"].flatten().to_numpy().reshape(len(rows), 1, n_features)
        label_indices = pc.index_in(rows["mbti"], pa.array(labels)).to_numpy()
        abs_diffs = np.abs(vectors - centroids) / scales
        distances = (abs_diffs * weights).sum(axis=2, keepdims=True)
        shifted_distances = distances - distances.min(axis=1, keepdims=True)
        exp_scores = np.exp(-shifted_distances)
        losses = shifted_distances[np.arange(len(rows)), label_indices] + np.log(
            exp_scores.sum(axis=1)
        )
        probabilities = exp_scores / exp_scores.sum(axis=1, keepdims=True)
        centred_diffs = abs_diffs - (probabilities * abs_diffs).sum(
            axis=1, keepdims=True
        )
        gradients = centred_diffs[np.arange(len(rows)), label_indices]
        hessians = (probabilities * centred_diffs).transpose(0, 2, 1) @ centred_diffs
        stats = np.hstack([losses, gradients, hessians.reshape(len(rows), -1)])
        return np.rint(stats * _FIXED_POINT_SCALE).sum(axis=0)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), slice_rows):
                sums = sum_slice(batch.slice(start, slice_rows))
                yield pa.record_batch({"position": np.arange(len(sums)), "cell": sums})

    totals = (
        points.mapInArrow(compute_partial_sums, "position bigint, cell double")
        .groupBy("position")
        .agg(
            *named_columns(total=f"double(sum({exact('cell')})) / {_FIXED_POINT_SCALE}")
        )
    )
    stats = np.array([total for _, total in sorted(totals.collect())])
    return (
        stats[0],
        stats[1 : n_features + 1],
        stats[n_features + 1 :].reshape(n_features, n_features),
    )


def _solve_non_negative(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise ``x @ matrix @ x / 2 - target @ x`` over x >= 0 by coordinate descent."""
    solution = np.zeros(len(target))
    while True:
        previous = solution.copy()
        for i, row in enumerate(matrix):
            solution[i] = max(0.0, solution[i] + (target[i] - row @ solution) / row[i])
        if np.allclose(solution, previous, rtol=1e-9, atol=1e-12):
            return solution
