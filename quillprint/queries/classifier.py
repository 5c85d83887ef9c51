"""End-to-end reports for the nearest-centroid classifier and its variants."""

from pyspark.sql import DataFrame, SparkSession

from quillprint.columns import FEATURES
from quillprint.operators import centroids, validation
from quillprint.operators.annotators import RuleAnnotator
from quillprint.operators.entities import Gazetteer
from quillprint.operators.lexicon import Lexicon
from quillprint.operators.rosters import GOLD_ROSTER, INFERENCE_ROSTER, TRAINING_ROSTER
from quillprint.operators.skew import repartition_small_input
from quillprint.operators.timelines import SNAPSHOT
from quillprint.plans.classifier import Classifier
from quillprint.plans.corpus import Corpus
from quillprint.plans.retraining import retrain_on_deliveries
from quillprint.plans.selection import select_settings
from quillprint.plans.tuning import predict_tuned, train_scaled
from quillprint.queries.inputs import CURRENT_MODEL_FILE, ROLE_TO_ROSTER_EXPR, Inputs
from quillprint.queries.records import replies_received
from quillprint.session import create_local_table, materialize
from quillprint.sources.archive import empty_table

EMBEDDING_WIDTH = 64


def train_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one centroid per label, write the model as TSV and return the stored model."""
    inputs = Inputs(spark, folder)
    return Classifier(inputs.corpus).train(
        inputs.roster(TRAINING_ROSTER), inputs.model_path
    )


def predict_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model, then write each gold author's predicted type alongside their gold label."""
    inputs = Inputs(spark, folder)
    return _predict_gold(inputs, Classifier(inputs.corpus))


def split_train_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Split the roster files, then train and evaluate on separate splits without a gold set."""
    inputs = Inputs(spark, folder)
    (roster_path,) = inputs.roster_paths(TRAINING_ROSTER)
    split, evaluation = Classifier(inputs.corpus).split_train_evaluate(
        roster_path, inputs.model_path, inputs.workspace
    )
    return split.authors.join(
        evaluation.predictions.drop("gold"), "user_id", "left"
    ).selectExpr(
        "*",
        f"{evaluation.accuracy!r}D AS accuracy",
        f"{evaluation.mean_error!r}D AS mean_error",
    )


def train_evaluate_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Train and evaluate on the training and gold roster files, and return one summary row."""
    inputs = Inputs(spark, folder)
    training_path, gold_path = inputs.roster_paths(TRAINING_ROSTER, GOLD_ROSTER)
    evaluation = Classifier(inputs.corpus).train_evaluate(
        training_path, inputs.model_path, gold_path, inputs.output_path
    )
    schema = """trained bigint, labels bigint, gold_authors bigint, scored bigint, correct bigint,
        accuracy double, mean_error double"""
    return create_local_table(spark, [evaluation.totals()], schema)


def score_stored_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run batch inference on the authors in the unlabelled roster files and write the predictions."""
    inputs = Inputs(spark, folder)
    (roster_path,) = inputs.roster_paths(INFERENCE_ROSTER)
    model_path = f"{inputs.unpack_models()}/models/{CURRENT_MODEL_FILE}"
    predictions = Classifier(inputs.corpus).predict(
        roster_path, model_path, inputs.output_path
    )
    return predictions.drop("gold")


def deliveries_to_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the raw deliveries, retrain without a lexicon or gazetteer, and predict.

    Returns a row for every author in every roster, with ``reason`` set for dropped authors.
    """
    inputs = Inputs(spark, folder)
    pattern_annotator = RuleAnnotator(
        Lexicon(empty_table(spark, "lexicon")),
        Gazetteer(empty_table(spark, "gazetteer")),
    )
    corpus = Corpus.from_archive(inputs.archive, SNAPSHOT, pattern_annotator)
    training_path, gold_path, inference_path = inputs.roster_paths(
        TRAINING_ROSTER, GOLD_ROSTER, INFERENCE_ROSTER
    )
    authors = retrain_on_deliveries(
        Classifier(corpus, quarantine=inputs.quarantine),
        post_lines=inputs.archive.path("post_lines"),
        profile_lines=inputs.archive.path("profile_lines"),
        tables=f"{inputs.workspace}/tables",
        roster=training_path,
        gold=gold_path,
        listed=inference_path,
        model_path=inputs.model_path,
        output_path=inputs.output_path,
    )
    return authors.selectExpr(
        f"{ROLE_TO_ROSTER_EXPR} AS roster_name",
        "user_id",
        "mbti",
        "if(reason IS NULL, n_posts, 0) AS n_posts",
        "reason",
        "prediction",
        "error",
    )


def tune_on_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Tune the post limit and distance metric on the validation split, and test the best model once."""
    inputs = Inputs(spark, folder)
    (roster_path,) = inputs.roster_paths(TRAINING_ROSTER)
    selection = select_settings(
        inputs.corpus, roster_path, inputs.workspace, inputs.output_path
    )
    predictions = selection.validation_predictions.unionByName(
        selection.test_predictions
    )
    return selection.split.authors.join(
        predictions.drop("gold"), "user_id", "left"
    ).selectExpr(
        "*",
        f"{selection.winner.post_limit} AS post_limit",
        f"{selection.winner.is_scaled} AS is_scaled",
        f"{selection.test_accuracy!r}D AS test_accuracy",
    )


def evaluate_stored_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gold accuracy and mean error for every valid model file in a single pass."""
    inputs = Inputs(spark, folder)
    classifier = Classifier(inputs.corpus)
    models = inputs.stored_models()
    return classifier.compare_models(
        inputs.roster(GOLD_ROSTER), models, inputs.output_path
    )


def scaled_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Score the gold set with scaled features, so that post length does not dominate the distance."""
    inputs = Inputs(spark, folder)
    training, gold = inputs.training_and_gold()
    model_path = f"{inputs.workspace}/model"
    train_scaled(training, model_path)
    return predict_tuned(gold, model_path)


def extra_feature_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Score the gold set with replies received per post as a 23rd feature."""
    inputs = Inputs(spark, folder)
    reply_rates = materialize(
        replies_received(spark, folder).select("user_id", "reply_rate")
    )
    return _predict_gold(
        inputs, Classifier(inputs.corpus, (*FEATURES, "reply_rate"), reply_rates)
    )


def self_train_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Score the inference roster with self-training, refitting on pseudo-labels until convergence."""
    inputs = Inputs(spark, folder)
    unlabelled = inputs.listed(INFERENCE_ROSTER).join(
        inputs.labelled(TRAINING_ROSTER), "user_id", "left_anti"
    )
    return validation.self_train(*inputs.training_and(unlabelled))


def classify_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nearest-centroid classifier on dense embeddings instead of author features."""
    vectors = repartition_small_input(Inputs(spark, folder).table("embeddings"))
    return centroids.classify_vectors(
        vectors.withColumnRenamed("embedding", "vector"), "vec_id", EMBEDDING_WIDTH
    )


def _predict_gold(inputs: Inputs, classifier: Classifier) -> DataFrame:
    return classifier.train_evaluate(
        inputs.roster(TRAINING_ROSTER),
        inputs.model_path,
        inputs.roster(GOLD_ROSTER),
        inputs.output_path,
    ).predictions
