"""Nearest-centroid classifier.

A model is a table with one row per label: ``mbti``, one mean per feature and, if it was read
from a file, ``model_order``. Each author is assigned the label whose centroid has the smallest L1
distance to their features. Features are not scaled, so those with large magnitudes dominate.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from quillprint.columns import FEATURES
from quillprint.errors import InputError
from quillprint.functions import named_columns
from quillprint.functions.numbers import (
    divide_half_even,
    exact,
    from_fixed_point,
    fixed_point_vector,
)
from quillprint.functions.vectors import collect_by_position
from quillprint.operators.nearest import L1, Centroids

# Relative tolerance within which floating-point distances are treated as tied.
TIE_TOLERANCE = 1e-9

PREDICTION_EXPR = "nearest.label AS prediction"
ERROR_EXPR = f"{from_fixed_point('nearest.distance')} AS error"


def fit(authors: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute the exact mean of each feature per ``mbti``, rounded to five decimals."""
    label_sums = sum_vectors_by_label(
        assemble_vectors(authors, "mbti", features=features)
    )
    return means_to_model(with_mean_vectors(label_sums), features).drop("authors")


def predict(
    authors: DataFrame, model: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Predict a label for each author.

    Returns ``user_id``, ``prediction``, ``gold`` (if labelled) and the distance as ``error``.
    """
    return assign(authors, model_to_centroids(model, features), features=features)


def assign(
    authors: DataFrame,
    centroids: Centroids,
    *passthrough_cols: str,
    features: Sequence[str] = FEATURES,
    error: str = ERROR_EXPR,
    distance: str = L1,
    tolerance: float = 0.0,
) -> DataFrame:
    """Assign each author to the nearest centroid.

    Like ``predict``, but takes prepared centroids, ``passthrough_cols`` and a custom distance.
    """
    gold_cols = ["gold"] if "mbti" in authors.columns else []
    labelled_df = authors.withColumnRenamed("mbti", "gold")
    points = assemble_vectors(
        labelled_df, "user_id", *passthrough_cols, *gold_cols, features=features
    )
    return centroids.nearest(points, distance=distance, tolerance=tolerance).selectExpr(
        "user_id", *passthrough_cols, PREDICTION_EXPR, *gold_cols, error
    )


def validate_model(model: DataFrame, features: Sequence[str] = FEATURES) -> None:
    """Check that a user-supplied model has exactly these features and unique, non-null labels."""
    _validate_feature_columns(model, features)
    if not model.groupBy("mbti").count().filter("count > 1 OR mbti IS NULL").isEmpty():
        raise InputError("The model has a missing or repeated label.")


def model_to_centroids(
    model: DataFrame, features: Sequence[str] = FEATURES
) -> Centroids:
    """Prepare a model for scoring; its feature columns must match ``features`` exactly."""
    _validate_feature_columns(model, features)
    tie_order_expr = "model_order" if "model_order" in model.columns else "0"
    centroids = Centroids(
        assemble_vectors(
            model, "mbti AS label", f"{tie_order_expr} AS tie_order", features=features
        )
    )
    if not centroids.size:
        raise InputError("The model has no rows.")
    return centroids


def assemble_vectors(
    df: DataFrame, *passthrough_exprs: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Select ``passthrough_exprs`` and assemble the features into a fixed-point ``vector``."""
    missing_features = [name for name in features if name not in df.columns]
    if missing_features:
        raise InputError(f"The table lacks the features {', '.join(missing_features)}.")
    return df.selectExpr(
        *passthrough_exprs, f"{fixed_point_vector(features)} AS vector"
    )


def sum_vectors_by_label(points: DataFrame, *keys: str) -> DataFrame:
    """Compute the ``authors`` count and exact element-wise ``sums`` per ``label`` and ``keys``."""
    label_expr = (
        "coalesce(mbti, raise_error('A training author has no label.')) AS label"
    )
    return (
        points.selectExpr(
            *keys, label_expr, "posexplode_outer(vector) AS (position, units)"
        )
        .groupBy(*keys, "label", "position")
        .agg(*named_columns(authors="count(*)", summed=f"sum({exact('units')})"))
        .groupBy(*keys, "label")
        .agg(*named_columns(authors="min(authors)", sums=collect_by_position("summed")))
    )


def merge_label_sums(partial_sums: Sequence[DataFrame]) -> DataFrame:
    """Merge several ``sum_vectors_by_label`` results by adding their counts and sums."""
    return (
        reduce(DataFrame.unionByName, partial_sums)
        .selectExpr("label", "authors", "posexplode(sums) AS (position, summed)")
        .groupBy("label", "position")
        .agg(*named_columns(authors="sum(authors)", summed="sum(summed)"))
        .groupBy("label")
        .agg(*named_columns(authors="min(authors)", sums=collect_by_position("summed")))
    )


def with_mean_vectors(label_sums: DataFrame) -> DataFrame:
    """Add the mean ``vector``, rounded to fixed point, to a ``sum_vectors_by_label`` result."""
    mean_expr = divide_half_even("summed", "authors")
    return label_sums.selectExpr(
        "*", f"transform(sums, summed -> {mean_expr}) AS vector"
    )


def means_to_model(means: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Unpack ``with_mean_vectors`` output into ``mbti``, ``authors`` and one column per feature."""
    feature_exprs = (
        f"{from_fixed_point(f'vector[{i}]')} AS `{name}`"
        for i, name in enumerate(features)
    )
    return means.selectExpr("label AS mbti", "authors", *feature_exprs)


def fit_centroids(points: DataFrame) -> Centroids:
    """Fit centroids to ``(mbti, vector)`` points and prepare them for scoring."""
    return Centroids(
        with_mean_vectors(sum_vectors_by_label(points)).select("label", "vector")
    )


def classify_vectors(vectors: DataFrame, key: str, dimension: int) -> DataFrame:
    """Fit and score any ``(key, label, vector)`` table in double precision.

    Rows whose vector is not ``dimension`` finite numbers are dropped. Unlabelled rows are scored
    but excluded from fitting. Returns ``key``, ``prediction``, ``gold`` and ``error``.
    """
    points = vectors.filter(
        f"size(vector) = {dimension:d} AND forall(vector, x -> abs(x) < double('inf'))"
    ).selectExpr(key, "label AS gold", "CAST(vector AS array<double>) AS vector")
    centroids = Centroids(
        points.filter("gold IS NOT NULL")
        .selectExpr("gold AS label", "posexplode(vector) AS (position, value)")
        .groupBy("label", "position")
        .agg(*named_columns(mean="avg(value)"))
        .groupBy("label")
        .agg(*named_columns(vector=collect_by_position("mean")))
    )
    if not centroids.size:
        raise InputError("No usable vector has a label.")
    return centroids.nearest(points, [key], tolerance=TIE_TOLERANCE).selectExpr(
        key, PREDICTION_EXPR, "gold", "nearest.distance AS error"
    )


def _validate_feature_columns(model: DataFrame, features: Sequence[str]) -> None:
    mismatched_cols = (set(model.columns) - {"model_order"}) ^ {"mbti", *features}
    if mismatched_cols:
        raise InputError(
            f"The model and the features differ in {', '.join(sorted(mismatched_cols))}."
        )
