"""Jobs that retrain the classifier on an updated corpus, and train and evaluate annotators."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from quillprint.functions import named_columns
from quillprint.functions.numbers import round_half_even
from quillprint.learning.taggers import LearnedAnnotator
from quillprint.operators.annotators import Annotator, PassthroughAnnotator
from quillprint.operators.features import compute_post_features
from quillprint.plans.classifier import Classifier, Roster, validate_paths
from quillprint.plans.ingestion import merge_deliveries
from quillprint.session import materialize

log = logging.getLogger(__name__)

# Features that depend on lemmas, part-of-speech tags and named entities.
ANNOTATED_FEATURES = ("vocab_size", "adjectives", "named_entities")


@dataclass(frozen=True)
class AnnotatorEvaluation:
    """An annotator's rounded per-author features on hand-annotated posts, and each feature's
    deviation: the total absolute error divided by the sum of the hand-annotated values.
    """

    features: DataFrame
    deviations: dict[str, float | None]


def retrain_on_deliveries(
    classifier: Classifier,
    *,
    post_lines: str,
    profile_lines: str,
    tables: str,
    roster: Roster,
    gold: Roster,
    listed: Roster | None,
    model_path: str,
    output_path: str,
) -> DataFrame:
    """Merge raw deliveries into the ``tables`` directory, then run ``train_predict`` on the result.

    The merge is idempotent, and deliveries may be split into batches and applied in any order.
    """
    validate_paths([roster, gold, listed], model_path, output_path)
    corpus = merge_deliveries(classifier.corpus, post_lines, profile_lines, tables)
    updated_classifier = replace(classifier, corpus=corpus)
    return updated_classifier.train_predict(
        roster, model_path, gold, listed, output_path
    )


def train_annotator(tagged_posts: DataFrame, path: str) -> LearnedAnnotator:
    """Fit an annotator on hand-annotated posts, save it and return the saved copy."""
    return LearnedAnnotator.fit(tagged_posts).save(path)


def evaluate_annotator(
    annotator: Annotator, tagged_posts: DataFrame
) -> AnnotatorEvaluation:
    """Re-annotate the token forms of hand-annotated posts and compare features with the ground truth."""
    posts = tagged_posts.filter("user_id IS NOT NULL")
    untagged_posts = posts.selectExpr(
        "text_id AS post_id",
        "user_id",
        "text",
        "coalesce(tokens.form, array()) AS forms",
    )
    predicted = materialize(
        compute_post_features(untagged_posts, annotator, ANNOTATED_FEATURES)
    )
    expected = compute_post_features(posts, PassthroughAnnotator(), ANNOTATED_FEATURES)
    deviation_exprs = {
        name: f"try_divide(sum(abs(found.{name} - given.{name})), sum(given.{name}))"
        for name in ANNOTATED_FEATURES
    }
    joined = predicted.alias("found").join(expected.alias("given"), "user_id")
    deviations = joined.agg(*named_columns(**deviation_exprs)).first().asDict()
    log.info("Deviations from the hand-made annotations: %s.", deviations)
    rounded_columns = named_columns(
        **{name: round_half_even(name) for name in ANNOTATED_FEATURES}
    )
    return AnnotatorEvaluation(
        predicted.select("user_id", *rounded_columns), deviations
    )
