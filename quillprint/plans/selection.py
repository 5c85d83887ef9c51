"""Select the timeline limit and distance metric on the validation split."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from quillprint.errors import InputError
from quillprint.functions.vectors import array, dot, double_array
from quillprint.operators import centroids, splits
from quillprint.operators.diagnostics import compute_stddevs_by_view
from quillprint.operators.evaluation import compute_metrics
from quillprint.operators.nearest import GAPS, L1, Centroids
from quillprint.operators.timelines import with_drop_reason
from quillprint.plans.classifier import Roster, Split, validate_paths, split_roster
from quillprint.plans.corpus import Corpus
from quillprint.plans.experiments import LIMITS, compute_features_by_limit
from quillprint.plans.tuning import scales_to_weights, predict_tuned
from quillprint.sources.models import read_tuned_model, write_tuned_model
from quillprint.sources.outputs import write_tables
from quillprint.sources.predictions import read_predictions, write_predictions

log = logging.getLogger(__name__)


@dataclass(frozen=True, order=True)
class Candidate:
    """A hyperparameter combination and its counts of scored and correctly classified validation authors."""

    post_limit: int
    is_scaled: bool
    scored: int
    correct: int


@dataclass(frozen=True)
class SelectionResult:
    """The evaluated candidates, the best one, and its stored predictions for the test split."""

    split: Split
    candidates: list[Candidate]
    winner: Candidate
    validation_predictions: DataFrame
    test_predictions: DataFrame
    test_accuracy: float


def select_settings(
    corpus: Corpus,
    roster: Roster,
    work_dir: str,
    output_path: str,
    limits: Sequence[int] = LIMITS,
    seed: int = splits.SEED,
) -> SelectionResult:
    """Grid-search the limits with unscaled and scaled distances, and test the best candidate once.

    Candidates are fitted on the train split only. The one with the most correct validation
    predictions is selected; ties prefer the smaller limit, then the unscaled distance. The
    ``split``, best ``model``, ``rejected`` roster files and ``dropped`` authors are written
    under ``work_dir``.
    """
    spark = corpus.spark
    limits = sorted(set(limits))
    model_path = f"{work_dir}/model"
    validate_paths([roster], None, output_path)
    split = split_roster(
        spark, roster, f"{work_dir}/split", seed, f"{work_dir}/rejected"
    )
    features = compute_features_by_limit(corpus, split.authors, limits).join(
        split.authors, "user_id"
    )
    train, validation, test = (
        features.filter(f"split = '{split_name}'") for split_name in splits.SPLIT_NAMES
    )
    scales = compute_stddevs_by_view(train)
    candidates = (
        _evaluate_candidates(train, validation, limits, scales) if scales else []
    )
    for candidate in candidates:
        log.info("Validated %s.", candidate)
    best = max(candidates, key=lambda candidate: candidate.correct, default=None)
    view = limits.index(best.post_limit) if best else 0
    view_filter = f"view = {view}"
    if not best or not best.scored or test.filter(view_filter).isEmpty():
        raise InputError("Tuning needs a usable author in each part of the split.")

    best_scales = scales[view] if best.is_scaled else None
    model = centroids.fit(train.filter(view_filter))
    write_tuned_model(model, model_path, post_limit=best.post_limit, scales=best_scales)
    write_predictions(predict_tuned(test.filter(view_filter), model_path), output_path)
    authors_with_reason = with_drop_reason(
        split.authors, corpus.profiles, features.filter(view_filter)
    )
    write_tables(
        f"{work_dir}/dropped", authors=authors_with_reason.filter("reason IS NOT NULL")
    )
    test_predictions = read_predictions(spark, output_path)
    accuracy = compute_metrics(test_predictions).first().accuracy
    log.info("Chose %s; its test accuracy is %.4f.", best, accuracy)
    log.info(
        "Wrote predictions to %s and dropped authors to %s/dropped.",
        output_path,
        work_dir,
    )
    validation_predictions = predict_tuned(validation.filter(view_filter), model_path)
    return SelectionResult(
        split, candidates, best, validation_predictions, test_predictions, accuracy
    )


def predict_selected(corpus: Corpus, authors: DataFrame, model_path: str) -> DataFrame:
    """Score new authors with a model saved by ``select_settings``, using its stored post limit."""
    _, settings = read_tuned_model(corpus.spark, model_path)
    timeline = replace(corpus.timeline, limit=settings["post_limit"])
    return predict_tuned(
        replace(corpus, timeline=timeline).features(authors), model_path
    )


def _evaluate_candidates(
    train: DataFrame,
    validation: DataFrame,
    limits: list[int],
    scales: dict[int, dict[str, float]],
) -> list[Candidate]:
    """Evaluate both distance metrics for every view that has training authors, in a single job."""
    sums = centroids.sum_vectors_by_label(
        centroids.assemble_vectors(train, "view", "mbti"), "view"
    )
    model = Centroids(
        centroids.with_mean_vectors(sums).select("view", "label", "vector")
    )
    validation_vectors = centroids.assemble_vectors(
        validation, "user_id", "view", "mbti AS gold"
    )
    weights = array(
        double_array(scales_to_weights(scales.get(view, {})).values())
        for view in range(len(limits))
    )

    def predict(is_scaled: bool) -> DataFrame:
        distance = dot(GAPS, f"{weights}[view]") if is_scaled else L1
        nearest = model.nearest(
            validation_vectors,
            ["user_id", "view"],
            f"if(centroid.view = view, {distance}, NULL)",
            centroids.TIE_TOLERANCE * is_scaled,
        )
        return nearest.selectExpr(
            "view",
            f"{is_scaled} AS is_scaled",
            "gold",
            centroids.PREDICTION_EXPR,
            centroids.ERROR_EXPR,
        )

    metrics = compute_metrics(predict(False).union(predict(True)), "view", "is_scaled")
    counts = {
        (row.view, row.is_scaled): (row.scored, row.correct)
        for row in metrics.collect()
    }
    return sorted(
        Candidate(limits[view], is_scaled, *counts.get((view, is_scaled), (0, 0)))
        for view in scales
        for is_scaled in (False, True)
    )
