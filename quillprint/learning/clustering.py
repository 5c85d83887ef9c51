"""k-medians clustering of authors using the classifier's L1 distance."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from quillprint.columns import FEATURES
from quillprint.functions import named_columns
from quillprint.functions.numbers import from_fixed_point
from quillprint.functions.vectors import array, collect_by_position
from quillprint.operators.centroids import assemble_vectors
from quillprint.operators.nearest import L1, Centroids
from quillprint.session import create_local_table, materialize

_INIT_PASSES = 3
_SKETCH_ACCURACY = 2000


def cluster_authors(
    authors: DataFrame, num_clusters: int = 16, tolerance: float = 0.02, seed: int = 42
) -> DataFrame:
    """Return each author's ``cluster_id`` and ``distance`` to that cluster's median.

    Alternates cluster assignment and exact median updates over all authors until the fraction of
    authors with a closer centroid is at most ``tolerance``. Convergence is guaranteed, since every
    iteration before that reduces the total distance.
    """
    points = materialize(assemble_vectors(authors, "user_id"))
    assignments = materialize(
        _init_centroids(points, num_clusters, seed)
        .nearest(points)
        .selectExpr("user_id", "vector", "nearest.label AS cluster_id")
    )
    has_converged = False
    while not has_converged:
        centroids = Centroids(_compute_medians(assignments))
        current = centroids.nearest(
            assignments, distance=f"if(centroid.label = cluster_id, {L1}, NULL)"
        )
        current = current.selectExpr(
            *assignments.columns, "nearest.distance AS own_distance"
        )
        distances = materialize(
            centroids.nearest(current).selectExpr(
                *current.columns, "nearest.label", "nearest.distance"
            )
        )
        has_converged, cluster_ids = distances.selectExpr(
            f"count_if(distance < own_distance) <= {max(tolerance, 0)} * count(*)",
            "sort_array(collect_set(cluster_id))",
        ).first()
        assignments = distances.selectExpr("user_id", "vector", "label AS cluster_id")
    return distances.selectExpr(
        "user_id",
        f"int(array_position({array(map(str, cluster_ids))}, cluster_id)) - 1 AS cluster_id",
        f"{from_fixed_point('own_distance')} AS distance",
    )


def _compute_medians(assignments: DataFrame) -> DataFrame:
    """Compute the exact lower median per cluster and feature without sorting whole clusters.

    A quantile sketch gives lower and upper bounds on the median. Clamping the values to those
    bounds preserves the median and leaves only a few distinct values to count.
    """
    keys = ["cluster_id", "position"]
    values = assignments.selectExpr(
        "cluster_id", "posexplode(vector) AS (position, value)"
    )
    margin = 4 / _SKETCH_ACCURACY
    quantiles = f"array({0.5 - margin}, {0.5 + margin})"
    sketches = array(
        f"percentile_approx(vector[{position}], {quantiles}, {_SKETCH_ACCURACY})"
        for position in range(len(FEATURES))
    )
    # Safe to broadcast: one row per cluster and feature, regardless of the input size.
    bounds = broadcast(
        assignments.groupBy("cluster_id")
        .agg(*named_columns(brackets=sketches))
        .selectExpr("cluster_id", "posexplode(brackets) AS (position, bracket)")
    )
    partition_by = "PARTITION BY cluster_id, position"
    is_at_or_above_median = f"2 * sum(count) OVER ({partition_by} ORDER BY value) >= sum(count) OVER ({partition_by})"
    return (
        values.join(bounds, keys)
        .groupBy(
            *keys,
            *named_columns(value="least(greatest(value, bracket[0]), bracket[1])"),
        )
        .count()
        .withColumn("is_past_middle", expr(is_at_or_above_median))
        .filter("is_past_middle")
        .groupBy(keys)
        .agg(*named_columns(median="min(value)"))
        .groupBy(*named_columns(label="cluster_id"))
        .agg(*named_columns(vector=collect_by_position("median")))
    )


def _init_centroids(points: DataFrame, num_clusters: int, seed: int) -> Centroids:
    """Choose initial centroids from sampled candidates, in the style of k-means||.

    Each pass samples ``2 * num_clusters`` candidates with probability proportional to the distance
    from the nearest existing candidate. For the final selection, each candidate is weighted by the
    number of points nearest to it. Only the candidates are collected to the driver.
    """

    def to_centroids(vectors: list) -> Centroids:
        rows = [
            {"label": index, "vector": vector} for index, vector in enumerate(vectors)
        ]
        return Centroids(
            create_local_table(
                points.sparkSession, rows, "label int, vector array<double>"
            )
        )

    def sample_vectors(df: DataFrame, weight: str, count: int, iteration: int) -> list:
        uniform = f"(shiftrightunsigned(xxhash64({seed:d}, {iteration}, user_id), 12) + 0.5D) / {2**52}L"
        sampled = df.orderBy(expr(f"-ln({uniform}) / {weight}"), "user_id").limit(count)
        return [vector for (vector,) in sampled.select("vector").collect()]

    candidates = sample_vectors(points, "1", 1, 0)
    for iteration in range(1, _INIT_PASSES + 1):
        remaining_points = (
            to_centroids(candidates).nearest(points).filter("nearest.distance > 0")
        )
        candidates += sample_vectors(
            remaining_points, "nearest.distance", 2 * num_clusters, iteration
        )
    assignments = to_centroids(candidates).nearest(points)
    label_counts = sorted(assignments.groupBy("nearest.label").count().collect())
    vectors = np.array([candidates[label] for label, _ in label_counts])
    weights = np.array([count for _, count in label_counts])
    return to_centroids(
        vectors[_select_centroids_greedily(vectors, weights, num_clusters)].tolist()
    )


def _select_centroids_greedily(
    vectors: np.ndarray, weights: np.ndarray, num_clusters: int
) -> list[int]:
    """Return candidate indices, chosen greedily to minimize the total weighted L1 distance."""
    distances = np.array([np.abs(vectors - vector).sum(axis=1) for vector in vectors])
    selected = []
    min_distances = np.full(len(vectors), np.inf)
    while len(selected) < num_clusters and min_distances.any():
        selected.append(int((np.minimum(distances, min_distances) @ weights).argmin()))
        min_distances = np.minimum(min_distances, distances[selected[-1]])
    return selected
