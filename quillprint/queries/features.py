"""Reports that build and incrementally refresh feature tables and their variants."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from quillprint.columns import AUTHOR_COLUMNS, LINGUISTIC_FEATURES
from quillprint.operators import centroids, features
from quillprint.operators.annotators import PassthroughAnnotator
from quillprint.operators.rosters import INFERENCE_ROSTER
from quillprint.operators.skew import repartition_small_input
from quillprint.operators.timelines import SNAPSHOT, WHOLE_HISTORY
from quillprint.plans import fetching
from quillprint.plans.classifier import Classifier
from quillprint.plans.corpus import Corpus
from quillprint.plans.refresh import Refresh
from quillprint.plans.snapshots import backfill_snapshots, read_snapshots
from quillprint.queries.inputs import Inputs
from quillprint.session import materialize
from quillprint.sources.author_store import AuthorStore
from quillprint.sources.deliveries import parse_post_lines, parse_profile_lines
from quillprint.sources.tables import KeyedTable


def engagement_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each public author's seven engagement features from post metadata."""
    return features.engagement_features(Inputs(spark, folder).retained_posts())


def linguistic_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each public author's twelve linguistic features from the text of their retained posts."""
    corpus = Inputs(spark, folder).corpus
    return features.compute_post_features(
        corpus.retained_posts(), corpus.annotator, LINGUISTIC_FEATURES
    )


def author_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the description and all 22 features for every eligible author on any roster."""
    inputs = Inputs(spark, folder)
    return Classifier(inputs.corpus).author_features(inputs.roster())


def features_from_store(spark: SparkSession, folder: str) -> DataFrame:
    """Merge both deliveries into an author store and compute the unlabelled authors' features from it."""
    inputs = Inputs(spark, folder)
    store = AuthorStore(spark, f"{inputs.workspace}/by-author")
    fetching.bootstrap_store(store, inputs.archive)
    fetching.merge_post_delivery(
        store, parse_post_lines(repartition_small_input(inputs.table("post_lines")))
    )
    fetching.merge_profile_delivery(
        store, parse_profile_lines(inputs.table("profile_lines"))
    )
    corpus = Corpus.from_archive(inputs.archive, SNAPSHOT, store_path=store.path)
    return Classifier(corpus).author_features(inputs.roster(INFERENCE_ROSTER))


def features_from_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute linguistic features from hand-annotated tokens, without re-tagging."""
    posts = Inputs(spark, folder).table("tagged_posts").filter("user_id IS NOT NULL")
    return features.compute_post_features(
        posts, PassthroughAnnotator(), LINGUISTIC_FEATURES
    )


def document_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute linguistic features for each long document, without a lexicon or gazetteer."""
    return features.compute_single_text_features(
        repartition_small_input(Inputs(spark, folder).table("documents")), "doc_id"
    )


def full_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 22 features over each public account's full history instead of its newest posts."""
    corpus = replace(Inputs(spark, folder).corpus, timeline=WHOLE_HISTORY)
    return corpus.features().drop("description")


def monthly_feature_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return month-end snapshots of each public author's post features."""
    inputs = Inputs(spark, folder)
    backfill_snapshots(inputs.corpus, inputs.workspace)
    return read_snapshots(spark, inputs.workspace)


def refresh_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feature table, apply the deliveries, and return it with each author's ``outcome``."""
    inputs = Inputs(spark, folder)
    authors = materialize(inputs.listed())
    table = KeyedTable(spark, f"{inputs.workspace}/features", ["user_id"])
    table.replace(inputs.corpus.features(authors).selectExpr(*AUTHOR_COLUMNS))
    outcomes = (
        _build_refresh(inputs, authors)
        .update_features(table)
        .select("user_id", "outcome")
    )
    return (
        table.read()
        .join(outcomes, "user_id", "full")
        .selectExpr(
            "user_id", "coalesce(outcome, 'kept') AS outcome", *AUTHOR_COLUMNS[1:]
        )
    )


def refresh_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the inference roster's predictions, apply the deliveries, and flag changed predictions."""
    inputs = Inputs(spark, folder)
    model = inputs.current_model()
    authors = materialize(inputs.listed(INFERENCE_ROSTER))
    table = KeyedTable(spark, f"{inputs.workspace}/predictions", ["user_id"])
    table.replace(centroids.predict(inputs.corpus.features(authors), model))
    old_predictions = table.read().selectExpr("user_id", "prediction AS old_prediction")
    _build_refresh(inputs, authors).update_predictions(table, model)
    return old_predictions.join(table.read(), "user_id", "full").selectExpr(
        "*", "NOT old_prediction <=> prediction AS is_changed"
    )


def _build_refresh(inputs: Inputs, authors: DataFrame) -> Refresh:
    post_lines = repartition_small_input(inputs.table("post_lines"))
    profile_lines = inputs.table("profile_lines")
    return Refresh.from_lines(
        inputs.corpus, authors, post_lines, profile_lines, inputs.quarantine
    )
