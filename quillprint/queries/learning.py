"""Reports for learned models (saved and reloaded before use), clustering and nearest neighbours."""

from pyspark.sql import DataFrame, SparkSession

from quillprint.columns import LINGUISTIC_FEATURES
from quillprint.functions.labels import is_standard_type
from quillprint.functions.text import is_word
from quillprint.learning import clustering, discriminant, neighbours, words
from quillprint.learning.taggers import (
    EntityFinder,
    LearnedAnnotator,
    Lemmatizer,
    PosTagger,
    TokenModel,
    annotated_tokens,
)
from quillprint.operators.features import compute_post_features
from quillprint.operators.rosters import (
    GOLD_ROSTER,
    INFERENCE_ROSTER,
    TRAINING_ROSTER,
    labelled_authors,
)
from quillprint.operators.timelines import SNAPSHOT
from quillprint.plans.classifier import Classifier
from quillprint.plans.corpus import Corpus
from quillprint.plans.retraining import (
    ANNOTATED_FEATURES,
    evaluate_annotator,
    train_annotator,
)
from quillprint.plans.tuning import train_weighted
from quillprint.queries.inputs import ROLE_TO_ROSTER_EXPR, Inputs
from quillprint.session import create_local_table, materialize
from quillprint.sources.outputs import read_tables, write_tables

_IS_TRAINING = f"roster_name = '{TRAINING_ROSTER}'"
_IS_GOLD = f"roster_name = '{GOLD_ROSTER}'"


def learned_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict gold authors' types, with confidence, using a discriminant model on the 22 features."""
    inputs = Inputs(spark, folder)
    training, gold = inputs.training_and_gold()
    return discriminant.predict_types(
        gold, _save_and_reload(inputs, discriminant.fit_types(training))
    )


def learned_axis_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict gold authors' per-axis probabilities, so rare types share data with common ones."""
    inputs = Inputs(spark, folder)
    training, gold = (
        df.filter(is_standard_type("mbti")) for df in inputs.training_and_gold()
    )
    return discriminant.predict_axes(
        gold, _save_and_reload(inputs, discriminant.fit_axes(training))
    )


def learned_feature_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Learn per-feature distance weights to improve the existing centroid model's accuracy."""
    inputs = Inputs(spark, folder)
    weights = train_weighted(inputs.training(), f"{inputs.workspace}/model")
    rows = [{"feature": name, "weight": weight} for name, weight in weights.items()]
    return create_local_table(spark, rows, "feature string, weight double")


def learned_text_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict gold authors' types from term counts in retained posts instead of style features."""
    inputs = Inputs(spark, folder)
    authors = _labelled(inputs)
    texts = (
        inputs.corpus.retained_posts(authors)
        .select("user_id", "text")
        .join(authors, "user_id")
    )
    term_counts = materialize(words.term_counts(texts))
    model = _save_and_reload(inputs, words.fit_types(term_counts.filter(_IS_TRAINING)))
    return words.predict_types(term_counts.filter(_IS_GOLD), model)


def learned_description_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict per-axis probabilities from profile descriptions, even for authors without posts."""
    inputs = Inputs(spark, folder)
    texts = (
        inputs.profiles()
        .filter("NOT protected")
        .selectExpr("user_id", "description AS text")
    )
    authors = _labelled(inputs).filter(is_standard_type("mbti"))
    term_counts = materialize(words.term_counts(texts.join(authors, "user_id")))
    model = _save_and_reload(inputs, words.fit_axes(term_counts.filter(_IS_TRAINING)))
    return words.predict_axes(term_counts.filter(_IS_GOLD), model)


def learned_pos_tagger(spark: SparkSession, folder: str) -> DataFrame:
    """Predict POS tags for the held-out annotated posts, including out-of-vocabulary words."""
    return _predict_held_out(Inputs(spark, folder), PosTagger, "pos")


def learned_lemmatizer(spark: SparkSession, folder: str) -> DataFrame:
    """Predict lemmas for words in the held-out annotated posts, including unseen forms."""
    return _predict_held_out(Inputs(spark, folder), Lemmatizer, "lemma").filter(
        is_word("form")
    )


def learned_entity_finder(spark: SparkSession, folder: str) -> DataFrame:
    """Predict entity tags for the held-out annotated posts, including names not in a gazetteer."""
    return _predict_held_out(Inputs(spark, folder), EntityFinder, "ent")


def learned_annotator_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute linguistic features using the learned lemma, POS and entity models."""
    inputs = Inputs(spark, folder)
    return compute_post_features(
        inputs.corpus.retained_posts(), _train_annotator(inputs), LINGUISTIC_FEATURES
    )


def train_predict_learned_annotator(spark: SparkSession, folder: str) -> DataFrame:
    """Train and predict with a learned annotator instead of the lexicon and gazetteer.

    Returns the three annotator-dependent features for the training and gold authors, and for the
    authors of the held-out annotated posts, whose ``part`` is ``check``.
    """
    inputs = Inputs(spark, folder)
    annotator = _train_annotator(inputs)
    held_out_features = evaluate_annotator(
        annotator, inputs.tagged_posts("test")
    ).features
    corpus = Corpus.from_archive(inputs.archive, SNAPSHOT, annotator)
    authors = Classifier(corpus, quarantine=inputs.quarantine).train_predict(
        inputs.roster(TRAINING_ROSTER),
        inputs.model_path,
        inputs.roster(GOLD_ROSTER),
        None,
        inputs.output_path,
    )
    usable_authors = authors.filter("reason IS NULL").selectExpr(
        f"{ROLE_TO_ROSTER_EXPR} AS part",
        "user_id",
        "mbti",
        *ANNOTATED_FEATURES,
        "prediction",
        "error",
    )
    return usable_authors.unionByName(
        held_out_features.selectExpr("'check' AS part", "*"), allowMissingColumns=True
    )


def cluster_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Group all roster authors into 16 clusters to explore the structure of the feature space."""
    inputs = Inputs(spark, folder)
    (cohort,) = inputs.corpus.extract(listed=inputs.listed())
    return clustering.cluster_authors(cohort.required())


def similar_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest training authors for each unlabelled author, to explain predictions."""
    inputs = Inputs(spark, folder)
    training, unlabelled = inputs.training_and(inputs.listed(INFERENCE_ROSTER))
    return neighbours.find_nearest_authors(unlabelled, training)


def _labelled(inputs: Inputs) -> DataFrame:
    entries = inputs.roster().filter(f"{_IS_TRAINING} OR {_IS_GOLD}")
    return labelled_authors(entries, ["roster_name", "user_id"])


def _save_and_reload(inputs: Inputs, model: DataFrame) -> DataFrame:
    path = f"{inputs.workspace}/fitted"
    write_tables(path, model=model)
    return read_tables(model.sparkSession, path)["model"]


def _train_annotator(inputs: Inputs) -> LearnedAnnotator:
    return train_annotator(
        inputs.tagged_posts("train"), f"{inputs.workspace}/annotator"
    )


def _predict_held_out(
    inputs: Inputs, kind: type[TokenModel], target_field: str
) -> DataFrame:
    return (
        kind.fit(inputs.tagged_posts("train"))
        .save(f"{inputs.workspace}/{kind.__name__}")
        .apply(annotated_tokens(inputs.tagged_posts("test")))
        .selectExpr(
            "post_id AS text_id",
            "idx",
            "gold.form AS form",
            f"gold.{target_field} AS gold",
            f"{target_field} AS prediction",
        )
    )
