"""Experiments that vary which of an author's posts are used to compute features."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from quillprint.functions.vectors import array
from quillprint.operators.centroids import model_to_centroids
from quillprint.operators.diagnostics import prediction_stability
from quillprint.operators.features import (
    author_features,
    compute_post_features,
    compute_post_features_by_view,
)
from quillprint.operators.timelines import with_timeline_halves
from quillprint.operators.validation import compare_views
from quillprint.plans.corpus import Corpus
from quillprint.session import materialize

LIMITS = (10, 30, 60, 120, 240)


def compute_features_by_limit(
    corpus: Corpus, authors: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Compute author features for each timeline limit; ``view`` indexes the limits in ascending order."""
    max_limit_corpus = replace(
        corpus, timeline=replace(corpus.timeline, limit=max(limits))
    )
    exceeded_limits_expr = (
        f"filter({array(f'{limit:d}' for limit in limits)}, most -> most < recency)"
    )
    posts = max_limit_corpus.retained_posts(authors).selectExpr(
        "*",
        f"size({exceeded_limits_expr}) AS first_view",
        f"{len(limits) - 1} AS last_view",
    )
    post_features = compute_post_features_by_view(posts, corpus.annotator, len(limits))
    return materialize(author_features(post_features, corpus.profiles))


def sweep_limits(
    corpus: Corpus, training: DataFrame, gold: DataFrame, limits: Sequence[int] = LIMITS
) -> DataFrame:
    """Train and evaluate once per timeline limit, annotating each post only once.

    ``training`` and ``gold`` contain one ``(user_id, mbti)`` row per author.
    """
    sorted_limits_expr = array(f"{limit:d}" for limit in sorted(limits))
    features = compute_features_by_limit(corpus, training.union(gold), limits)
    results = compare_views(
        materialize(features.join(training, "user_id")),
        features.join(gold, "user_id"),
        len(limits),
    )
    return results.selectExpr(
        f"{sorted_limits_expr}[view] AS post_limit", "* EXCEPT (view)"
    )


def compare_halves(corpus: Corpus, authors: DataFrame, model: DataFrame) -> DataFrame:
    """Compare predictions from the older and newer halves of each author's retained posts."""
    halves = with_timeline_halves(corpus.retained_posts(authors))
    post_features = compute_post_features(
        halves, corpus.annotator, keys=("user_id", "is_newer")
    )
    return prediction_stability(
        author_features(post_features, corpus.profiles), model_to_centroids(model)
    )
