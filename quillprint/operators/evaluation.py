"""Evaluation metrics over ``(prediction, gold, error)`` rows."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from quillprint.functions import named_columns
from quillprint.functions.labels import AXES, is_standard_type
from quillprint.functions.numbers import SCALE_FACTOR, exact
from quillprint.functions.vectors import array
from quillprint.operators.skew import with_shuffled_position

ACTIVITY_BANDS = (1, 5, 20, 60)
BOOTSTRAP_BLOCK_ROWS = 4096

_ERROR_UNITS_EXPR = f"rint(error * {SCALE_FACTOR})"
_METRIC_AGGS = {
    "scored": "count(*)",
    "correct": "count_if(prediction = gold)",
    "accuracy": "try_divide(count_if(prediction = gold), count(*))",
    "mean_error": f"try_divide(double(sum({exact(_ERROR_UNITS_EXPR)})), count(*) * {SCALE_FACTOR})",
}


def compute_metrics(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute ``scored``, ``correct``, ``accuracy`` and ``mean_error``, overall or per ``keys``."""
    return predictions.groupBy(*keys).agg(*named_columns(**_METRIC_AGGS))


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Compute author count, share of the gold label and mean error per (gold, prediction) pair."""
    return compute_metrics(predictions, "gold", "prediction").selectExpr(
        "gold",
        "prediction",
        "scored AS authors",
        "scored / sum(scored) OVER (PARTITION BY gold) AS gold_share",
        "mean_error",
    )


def label_metrics(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for each label that occurs as gold or as a prediction."""
    return (
        predictions.selectExpr(
            "prediction = gold AS is_hit",
            "stack(2, gold, true, prediction, false) AS (mbti, is_gold)",
        )
        .groupBy("mbti")
        .agg(
            *named_columns(
                support="count_if(is_gold)",
                predicted="count_if(NOT is_gold)",
                correct="count_if(is_gold AND is_hit)",
            )
        )
        .selectExpr(
            "*",
            "try_divide(correct, predicted) AS precision",
            "try_divide(correct, support) AS recall",
            "2 * correct / (support + predicted) AS f1",
        )
    )


def axis_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute accuracy and the majority-class baseline for each of the four MBTI axes."""
    axis_counts_expr = array(
        f"""named_struct(
            'axis', '{axis}',
            'correct', count_if(substr(gold, {position}, 1) = substr(prediction, {position}, 1)),
            'first_letters', count_if(substr(gold, {position}, 1) = '{axis[0]}'))"""
        for position, axis in enumerate(AXES, start=1)
    )
    return (
        predictions.filter(
            f"{is_standard_type('gold')} AND {is_standard_type('prediction')}"
        )
        .agg(*named_columns(scored="count(*)", tallies=axis_counts_expr))
        .selectExpr("scored", "inline(tallies)")
        .selectExpr(
            "axis",
            "scored",
            "correct",
            "try_divide(correct, scored) AS accuracy",
            "try_divide(greatest(first_letters, scored - first_letters), scored) AS majority_share",
        )
    )


def accuracy_by_activity(
    predictions: DataFrame, lower_bounds: Sequence[int] = ACTIVITY_BANDS
) -> DataFrame:
    """Compute metrics per ``n_posts`` bucket; ``min_posts`` is the bucket's lower bound."""
    bucket_expr = (
        f"array_max(filter({array(map(str, lower_bounds))}, bound -> bound <= n_posts))"
    )
    return compute_metrics(
        predictions.withColumn("min_posts", expr(bucket_expr)), "min_posts"
    )


def bootstrap_intervals(
    predictions: DataFrame,
    confidence: float = 0.95,
    replicates: int = 2000,
    seed: int = 42,
) -> DataFrame:
    """Compute percentile bootstrap confidence intervals for accuracy and mean error.

    Each replicate samples n of the n authors with replacement. Authors are grouped into numbered
    blocks, and the draws are allocated to blocks by recursive bisection with binomial sampling.
    Every block derives the same allocation from the seed, so blocks are processed independently.
    Scans ``predictions`` several times.
    """
    overall_metrics = compute_metrics(predictions).first()
    block_size = BOOTSTRAP_BLOCK_ROWS
    num_authors = overall_metrics.scored

    def compute_sample_sizes(block_id: int) -> np.ndarray:
        sizes = np.full(replicates, num_authors)
        start = 0
        end = math.ceil(num_authors / block_size)
        while end - start > 1:
            middle = (start + end) // 2
            left_fraction = (middle - start) / (
                min(end, num_authors / block_size) - start
            )
            left_sizes = np.random.default_rng([seed, start, end]).binomial(
                sizes, left_fraction
            )
            sizes, start, end = (
                (left_sizes, start, middle)
                if block_id < middle
                else (sizes - left_sizes, middle, end)
            )
        return sizes

    def resample_block(block: pa.Table) -> pa.Table:
        rows = block.sort_by("user_id")
        block_id = block["block"][0].as_py()
        hits = rows["hit"].to_numpy()
        errors = rows["units"].to_numpy()
        rng = np.random.default_rng([seed, block_id, block_id + 1])
        samples = (
            rng.integers(len(rows), size=size)
            for size in compute_sample_sizes(block_id)
        )
        sums = np.array(
            [(hits[indices].sum(), errors[indices].sum()) for indices in samples]
        )
        return pa.table(
            [np.arange(replicates), *sums.T], ["replicate", "hits", "units"]
        )

    percentiles_expr = f"array({(1 - confidence) / 2!r}D, {(1 + confidence) / 2!r}D)"
    outcomes = predictions.selectExpr(
        "user_id",
        "0 AS everyone",
        "double(prediction <=> gold) AS hit",
        f"{_ERROR_UNITS_EXPR} AS units",
    )
    return (
        with_shuffled_position(outcomes, "everyone", "user_id", seed)
        .withColumn("block", expr(f"position DIV {block_size}"))
        .groupBy("block")
        .applyInArrow(resample_block, "replicate bigint, hits double, units double")
        .groupBy("replicate")
        .agg(
            *named_columns(
                hits="sum(hits)",
                error=f"double(sum({exact('units')})) / {SCALE_FACTOR}",
            )
        )
        .selectExpr(
            "stack(2, 'accuracy', hits, 'mean_error', error) AS (metric, total)"
        )
        .groupBy("metric")
        .agg(
            *named_columns(
                bounds=f"percentile(total / {overall_metrics.scored}, {percentiles_expr})"
            )
        )
        .select(
            "metric",
            lit(overall_metrics.scored).cast("bigint").alias("scored"),
            when(col("metric") == "accuracy", overall_metrics.accuracy)
            .otherwise(overall_metrics.mean_error)
            .alias("estimate"),
            *named_columns(lower_bound="bounds[0]", upper_bound="bounds[1]"),
        )
    )
