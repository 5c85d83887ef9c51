"""Experiments that fit or score many variants of the classifier.

Each takes tables with ``user_id``, ``mbti`` and the features, and handles all its variants in
the same pass over the authors.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from quillprint.columns import FEATURE_GROUPS, FEATURES
from quillprint.errors import InputError
from quillprint.functions import let, named_columns
from quillprint.functions.numbers import divide_half_even, exact
from quillprint.functions.vectors import array, l1_distance, string_array, total
from quillprint.operators.centroids import (
    ERROR_EXPR,
    PREDICTION_EXPR,
    assemble_vectors,
    fit_centroids,
    sum_vectors_by_label,
    with_mean_vectors,
)
from quillprint.operators.evaluation import compute_metrics
from quillprint.operators.nearest import GAPS, L1, Centroids
from quillprint.operators.splits import SEED, stratified_folds
from quillprint.session import create_local_table, materialize


def cross_validate(authors: DataFrame, folds: int = 5, seed: int = SEED) -> DataFrame:
    """Run stratified k-fold cross-validation and return predictions with per-fold accuracy."""
    points = materialize(
        stratified_folds(assemble_vectors(authors, "user_id", "mbti"), folds, seed)
    )
    if points.count() < folds:
        raise InputError(f"Cross-validation needs at least {folds} training authors.")
    other_folds = f"explode(array_remove(sequence(0, {folds - 1}), fold)) AS fold"
    sums = sum_vectors_by_label(
        points.selectExpr("mbti", "vector", other_folds), "fold"
    )
    centroids = Centroids(with_mean_vectors(sums).select("fold", "label", "vector"))
    predictions = materialize(
        centroids.nearest(
            points, distance=_same_group_distance_expr("fold")
        ).selectExpr("user_id", "mbti AS gold", "fold", PREDICTION_EXPR, ERROR_EXPR)
    )
    # One row per fold, so the broadcast size is bounded by `folds`.
    fold_metrics = compute_metrics(predictions, "fold").selectExpr(
        "fold", "accuracy AS fold_accuracy"
    )
    return predictions.join(broadcast(fold_metrics), "fold").select(
        *predictions.columns, "fold_accuracy"
    )


def leave_one_out(authors: DataFrame) -> DataFrame:
    """Predict each author from all others by subtracting them from their label's exact sums."""
    points = assemble_vectors(authors, "user_id", "mbti")
    mean_of_others = divide_half_even(
        f"summed - {exact('own')}", "centroid.authors - 1"
    )
    loo_centroid = f"zip_with(centroid.sums, point, (summed, own) -> {mean_of_others})"
    distance = f"""CASE WHEN centroid.label != mbti THEN {L1}
        WHEN centroid.authors > 1 THEN {l1_distance("point", loo_centroid)} END"""
    return (
        Centroids(with_mean_vectors(sum_vectors_by_label(points)))
        .nearest(points, distance=distance)
        .selectExpr("user_id", "mbti AS gold", PREDICTION_EXPR, ERROR_EXPR)
    )


def feature_ablation(gold: DataFrame, centroids: Centroids) -> DataFrame:
    """Compute metrics for the baseline and with each feature and feature group ``left_out``."""
    ablations = {"none": (), **{name: (name,) for name in FEATURES}, **FEATURE_GROUPS}
    ablated_distances = array(
        f"whole - ({_l1_distance_expr(names)})" for names in ablations.values()
    )
    distances = let("gap", GAPS, let("whole", total("gap"), ablated_distances))
    predictions = centroids.nearest_per_variant(
        assemble_vectors(gold, "user_id", "mbti AS gold"), distances, len(ablations)
    ).selectExpr(
        f"{string_array(ablations)}[variant] AS left_out",
        "gold",
        PREDICTION_EXPR,
        ERROR_EXPR,
    )
    return compute_metrics(predictions, "left_out")


def forward_selection(training: DataFrame, gold: DataFrame) -> DataFrame:
    """Select features greedily, at each step adding the one that maximizes training accuracy.

    Stops when no feature improves it. Gold results are only reported and never affect selection.
    """
    train_points = assemble_vectors(training, "user_id", "mbti", "true AS is_training")
    centroids = fit_centroids(train_points)
    points = train_points.unionByName(
        assemble_vectors(gold, "user_id", "mbti", "false AS is_training")
    )
    steps: list[dict] = []
    while len(steps) < len(FEATURES):
        selected = [step["feature"] for step in steps]
        distances = let(
            "base", _l1_distance_expr(selected), "transform(gap, extra -> base + extra)"
        )
        correct_counts = (
            centroids.nearest_per_variant(
                points,
                let("gap", GAPS, distances),
                len(FEATURES),
                ["user_id", "is_training"],
            )
            .groupBy("variant")
            .agg(
                *named_columns(
                    train_correct="count_if(nearest.label = mbti AND is_training)",
                    gold_correct="count_if(nearest.label = mbti AND NOT is_training)",
                )
            )
        )
        candidates = [
            row
            for row in correct_counts.collect()
            if FEATURES[row.variant] not in selected
        ]
        best = max(candidates, key=lambda row: (row.train_correct, -row.variant))
        if steps and best.train_correct <= steps[-1]["train_correct"]:
            break
        steps.append(
            {"step": len(steps) + 1, "feature": FEATURES[best.variant], **best.asDict()}
        )
    schema = "step int, feature string, train_correct bigint, gold_correct bigint"
    return create_local_table(training.sparkSession, steps, schema)


def self_train(
    training: DataFrame, unlabelled: DataFrame, max_iterations: int = 10
) -> DataFrame:
    """Pseudo-label ``unlabelled`` and refit, until convergence or ``max_iterations``."""
    labelled = assemble_vectors(training, "mbti")
    points = assemble_vectors(unlabelled, "user_id")
    state = (
        fit_centroids(labelled)
        .nearest(points)
        .selectExpr(
            "user_id",
            "vector",
            "nearest.label AS first_prediction",
            PREDICTION_EXPR,
            ERROR_EXPR,
        )
    )
    iterations, converged = 1, False
    while iterations < max_iterations and not converged:
        centroids = fit_centroids(labelled.union(state.select("prediction", "vector")))
        state = materialize(
            centroids.nearest(state).selectExpr(
                "user_id",
                "vector",
                "first_prediction",
                "prediction != nearest.label AS has_moved",
                PREDICTION_EXPR,
                ERROR_EXPR,
            )
        )
        iterations = iterations + 1
        converged = state.filter("has_moved").isEmpty()
    return state.selectExpr(
        "user_id", "first_prediction", "prediction", "error", f"{iterations} AS rounds"
    )


def predict_with_models(
    authors: DataFrame, models: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Predict labelled authors with every model in ``models``, identified by ``file_name``."""
    id_columns = ("file_name", "mbti AS label", "model_order AS tie_order")
    points = assemble_vectors(authors, "user_id", "mbti AS gold", features=features)
    return (
        Centroids(assemble_vectors(models, *id_columns, features=features))
        .nearest_per_group(points, "file_name")
        .selectExpr("file_name", "user_id", PREDICTION_EXPR, "gold", ERROR_EXPR)
    )


def compare_views(training: DataFrame, gold: DataFrame, n_views: int) -> DataFrame:
    """Train and evaluate on each numbered ``view`` of the features; return one row per view."""
    sums = sum_vectors_by_label(assemble_vectors(training, "view", "mbti"), "view")
    centroids = Centroids(with_mean_vectors(sums).select("view", "label", "vector"))
    points = assemble_vectors(gold, "user_id", "view", "mbti AS gold")
    predictions = centroids.nearest(
        points, ["user_id", "view"], _same_group_distance_expr("view")
    ).selectExpr("view", "gold", PREDICTION_EXPR, ERROR_EXPR)
    train_counts = training.groupBy("view").agg(*named_columns(trained="count(*)"))
    return (
        training.sparkSession.range(n_views, numPartitions=1)
        .selectExpr("int(id) AS view")
        .join(
            train_counts.join(compute_metrics(predictions, "view"), "view", "left"),
            "view",
            "left",
        )
        .fillna(0, ["trained", "scored", "correct"])
    )


def _same_group_distance_expr(group_col: str) -> str:
    return f"if(centroid.{group_col} = {group_col}, {L1}, NULL)"


def _l1_distance_expr(features: Sequence[str]) -> str:
    return " + ".join(["0D", *(f"gap[{FEATURES.index(name)}]" for name in features)])
