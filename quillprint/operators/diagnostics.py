"""Diagnostic reports for a nearest-centroid model and its features."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from quillprint.columns import FEATURES
from quillprint.functions import named_columns
from quillprint.functions.numbers import (
    SCALE_FACTOR,
    exact,
    from_fixed_point,
    round_half_even,
    feature_vector,
)
from quillprint.functions.vectors import gaps, l1_distance, string_array
from quillprint.operators.centroids import assemble_vectors
from quillprint.operators.nearest import L1, Centroids
from quillprint.operators.skew import top_per_group

_FEATURE_NAME_EXPR = f"{string_array(FEATURES)}[position] AS feature"
_SPLIT_BASE = 10**12


def class_distances(authors: DataFrame, centroids: Centroids) -> DataFrame:
    """Rank all labels by distance for each author, with each one's ``margin`` over the nearest."""
    return centroids.ranked(assemble_vectors(authors, "user_id")).selectExpr(
        "user_id",
        "label AS mbti",
        f"{from_fixed_point('distance')} AS distance",
        "place",
        f"{from_fixed_point('distance - least')} AS margin",
    )


def distance_shares(authors: DataFrame, centroids: Centroids) -> DataFrame:
    """Compute each feature's contribution to the authors' distances to their nearest centroid."""
    return (
        centroids.nearest(assemble_vectors(authors, "user_id"))
        .selectExpr(
            f"posexplode({gaps('vector', 'nearest.centroid.vector')}) AS (position, gap)"
        )
        .groupBy("position")
        .agg(*named_columns(mean_gap="avg(gap)", max_gap="max(gap)", summed="sum(gap)"))
        .agg(*named_columns(features="collect_list(struct(*))", all_gaps="sum(summed)"))
        .selectExpr("all_gaps", "inline(features)")
        .selectExpr(
            _FEATURE_NAME_EXPR,
            f"mean_gap / {SCALE_FACTOR} AS mean_gap",
            f"max_gap / {SCALE_FACTOR} AS max_gap",
            "try_divide(summed, all_gaps) AS gap_share",
        )
    )


def feature_separation(authors: DataFrame) -> DataFrame:
    """Compute each feature's range, standard deviation and share of variance explained by label."""
    label_stats = (
        _unpivot_features(authors)
        .groupBy("position", "mbti")
        .agg(
            *named_columns(
                n="count(*)",
                mean="avg(value)",
                variance="var_pop(value)",
                low="min(value)",
                high="max(value)",
            )
        )
    )
    feature_window = "OVER (PARTITION BY position)"
    return (
        label_stats.selectExpr(
            "*", f"sum(n * mean) {feature_window} / sum(n) {feature_window} AS overall"
        )
        .groupBy("position")
        .agg(
            *named_columns(
                n="sum(n)",
                mean_value="min(overall)",
                min_value="min(low)",
                max_value="max(high)",
                across="sum(n * pow(mean - overall, 2))",
                inside="sum(n * variance)",
            )
        )
        .selectExpr(
            _FEATURE_NAME_EXPR,
            "mean_value",
            "min_value",
            "max_value",
            "if(min_value < max_value, sqrt((across + inside) / n), 0) AS deviation",
            "if(min_value < max_value, across / (across + inside), NULL) AS explained",
        )
    )


def compute_feature_stddevs(authors: DataFrame) -> dict[str, float]:
    """Compute each feature's population standard deviation; exactly 0 for a constant feature."""
    return compute_stddevs_by_view(authors.withColumn("view", lit(0))).get(0, {})


def compute_stddevs_by_view(authors: DataFrame) -> dict[int, dict[str, float]]:
    """Compute each feature's population standard deviation for every non-empty ``view``.

    Results are deterministic because they use exact sums and sums of squares. Values are split
    into high and low parts so that their products do not overflow the decimal type.
    """
    split_df = (
        assemble_vectors(authors, "view")
        .selectExpr("view", "posexplode(vector) AS (position, value)")
        .selectExpr(
            "view",
            "position",
            f"CAST({exact('value')} DIV {_SPLIT_BASE}L AS decimal(16, 0)) AS high",
            f"CAST({exact('value')} % {_SPLIT_BASE}L AS decimal(16, 0)) AS low",
        )
    )
    sum_terms = ("1", "high", "low", "high * high", "high * low", "low * low")
    sums_df = split_df.groupBy("view", "position").agg(
        *(F.sum(expr(term)) for term in sum_terms)
    )
    stddevs = defaultdict(dict)
    for view, position, *totals in sorted(sums_df.collect()):
        n, high, low, high_high, high_low, low_low = map(int, totals)
        sum_of_squares = (
            high_high * _SPLIT_BASE**2 + 2 * high_low * _SPLIT_BASE + low_low
        )
        scaled_stddev = math.sqrt(n * sum_of_squares - (high * _SPLIT_BASE + low) ** 2)
        stddevs[view][FEATURES[position]] = scaled_stddev / n / SCALE_FACTOR
    return dict(stddevs)


def feature_quantiles(authors: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate ``p05``, ``p50`` and ``p95`` per label and feature.

    The relative rank error is at most ``1 / accuracy``.
    """
    quantiles_expr = (
        f"percentile_approx(value, array(0.05D, 0.5D, 0.95D), {accuracy:d})"
    )
    return (
        _unpivot_features(authors)
        .groupBy("mbti", "position")
        .agg(*named_columns(authors="count(*)", q=quantiles_expr))
        .selectExpr(
            "mbti",
            _FEATURE_NAME_EXPR,
            "authors",
            "q[0] AS p05",
            "q[1] AS p50",
            "q[2] AS p95",
        )
    )


def typical_authors(
    authors: DataFrame, centroids: Centroids, top_n: int = 10
) -> DataFrame:
    """Return each label's ``top_n`` nearest and ``top_n`` farthest authors from its centroid."""
    points = assemble_vectors(authors, "user_id", "mbti")
    candidates = centroids.nearest(
        points, distance=f"if(centroid.label = mbti, {L1}, NULL)"
    ).selectExpr(
        "user_id",
        "mbti",
        "nearest.distance AS units",
        "stack(2, 'typical', 1, 'outlier', -1) AS (side, direction)",
    )
    return top_per_group(
        candidates, ["mbti", "side"], "units * direction, user_id", top_n, "place"
    ).selectExpr(
        "mbti", "side", "place", "user_id", f"{from_fixed_point('units')} AS distance"
    )


def model_drift(stored_model: DataFrame, fresh_model: DataFrame) -> DataFrame:
    """Compare two models per label and feature; ``shift`` is the fresh minus the stored value."""
    # Subtract as decimals, since floating-point error could change how an exact half is rounded.
    shift_expr = " - ".join(
        f"try_cast({prefix}_value AS decimal(36, 15))" for prefix in ("fresh", "stored")
    )
    return (
        _unpivot_features(stored_model, "stored_value")
        .join(
            _unpivot_features(fresh_model, "fresh_value"), ["mbti", "position"], "full"
        )
        .selectExpr(
            "mbti",
            _FEATURE_NAME_EXPR,
            "stored_value",
            "fresh_value",
            f"coalesce(double({round_half_even(shift_expr)}), fresh_value - stored_value) AS shift",
        )
    )


def prediction_stability(split_features: DataFrame, centroids: Centroids) -> DataFrame:
    """Compare the predictions for each author's two feature rows, distinguished by ``is_newer``."""
    points = assemble_vectors(split_features, "user_id", "is_newer", "n_posts")
    prediction_struct = "named_struct('label', nearest.label, 'vector', vector)"
    return (
        centroids.nearest(points, ["user_id", "is_newer"])
        .groupBy("user_id")
        .agg(
            *named_columns(
                n_posts="sum(n_posts)",
                older=f"min_by({prediction_struct}, is_newer)",
                newer=f"max_by({prediction_struct}, is_newer)",
            )
        )
        .selectExpr(
            "user_id",
            "n_posts",
            "older.label AS older_prediction",
            "newer.label AS newer_prediction",
            f"{from_fixed_point(l1_distance('older.vector', 'newer.vector'))} AS feature_shift",
        )
    )


def _unpivot_features(
    df: DataFrame, value_col: str = "value", features: Sequence[str] = FEATURES
) -> DataFrame:
    return df.selectExpr(
        "mbti", f"posexplode({feature_vector(features)}) AS (position, {value_col})"
    )
