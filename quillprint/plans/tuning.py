"""Nearest-centroid models with per-feature scaling or weighting in the distance metric."""

from pyspark.sql import DataFrame

from quillprint.columns import FEATURES
from quillprint.functions.numbers import SCALE_FACTOR
from quillprint.learning.weights import fit_weights
from quillprint.operators import centroids
from quillprint.operators.diagnostics import compute_feature_stddevs
from quillprint.operators.nearest import weighted_l1
from quillprint.session import materialize
from quillprint.sources.models import read_tuned_model, write_tuned_model


def train_scaled(training: DataFrame, path: str) -> dict[str, float]:
    """Fit and save centroids with per-feature standard deviations as scales, and return the scales."""
    scales = compute_feature_stddevs(training)
    write_tuned_model(centroids.fit(training), path, scales=scales)
    return scales


def train_weighted(training: DataFrame, path: str) -> dict[str, float]:
    """Fit and save centroids with learned per-feature weights, and return the weights."""
    model = materialize(centroids.fit(training))
    weights = fit_weights(training, model)
    write_tuned_model(model, path, weights=weights)
    return weights


def scales_to_weights(scales: dict[str, float]) -> dict[str, float]:
    """Convert scales to reciprocal weights; features with a scale of 0 get a weight of 0."""
    return {name: 1 / scale if scale else 0.0 for name, scale in scales.items()}


def predict_tuned(authors: DataFrame, path: str) -> DataFrame:
    """Predict with a stored model, applying its scales or weights if present."""
    model, settings = read_tuned_model(authors.sparkSession, path)
    weights = settings.get("weights") or scales_to_weights(settings.get("scales") or {})
    if not weights:
        return centroids.predict(authors, model)
    return centroids.assign(
        authors,
        centroids.model_to_centroids(model),
        error=f"nearest.distance / {SCALE_FACTOR} AS error",
        distance=weighted_l1([weights[name] for name in FEATURES]),
        tolerance=centroids.TIE_TOLERANCE,
    )
