"""Classifier evaluation and diagnostic reports."""

from pyspark.sql import DataFrame, SparkSession

from quillprint.operators import centroids, diagnostics, evaluation, validation
from quillprint.operators.nearest import Centroids
from quillprint.operators.rosters import GOLD_ROSTER, INFERENCE_ROSTER, TRAINING_ROSTER
from quillprint.plans import experiments
from quillprint.queries.inputs import Inputs
from quillprint.session import materialize


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix of gold and predicted types."""
    return evaluation.confusion_matrix(_predict_gold(spark, folder))


def label_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 per type, since accuracy alone masks errors on rare types."""
    return evaluation.label_metrics(_predict_gold(spark, folder))


def axis_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare accuracy on each of the four MBTI axes with a majority-class baseline."""
    return evaluation.axis_accuracy(_predict_gold(spark, folder))


def accuracy_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Break down accuracy and error by the number of posts used for an author's features."""
    return evaluation.accuracy_by_activity(_predict_gold(spark, folder))


def accuracy_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for gold accuracy and mean error."""
    return evaluation.bootstrap_intervals(materialize(_predict_gold(spark, folder)))


def class_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each roster author's distance to every centroid, to show runners-up and near ties."""
    inputs = Inputs(spark, folder)
    training, all_authors = inputs.training_and(inputs.listed())
    return diagnostics.class_distances(all_authors, _fit_training_centroids(training))


def distance_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's contribution to the distances in the gold predictions."""
    training, gold = Inputs(spark, folder).training_and_gold()
    return diagnostics.distance_shares(gold, _fit_training_centroids(training))


def feature_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's dispersion in the training set and the share explained by type."""
    return diagnostics.feature_separation(Inputs(spark, folder).training())


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each feature's median and tail quantiles per type, to detect unrepresentative means."""
    return diagnostics.feature_quantiles(Inputs(spark, folder).training())


def typical_authors(spark: SparkSession, folder: str) -> DataFrame:
    """List each type's ten most typical training authors and the ten that most influence its centroid."""
    training = Inputs(spark, folder).training()
    return diagnostics.typical_authors(training, _fit_training_centroids(training))


def model_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure per-feature drift between the current model and a retrained one."""
    inputs = Inputs(spark, folder)
    return diagnostics.model_drift(
        inputs.current_model(), centroids.fit(inputs.training())
    )


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Run stratified five-fold cross-validation on the training authors."""
    return validation.cross_validate(Inputs(spark, folder).training())


def leave_one_out(spark: SparkSession, folder: str) -> DataFrame:
    """Run leave-one-out cross-validation on the training authors."""
    return validation.leave_one_out(Inputs(spark, folder).training())


def feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gold accuracy with each feature and each feature group removed in turn."""
    training, gold = Inputs(spark, folder).training_and_gold()
    return validation.feature_ablation(gold, _fit_training_centroids(training))


def forward_feature_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Select a feature subset by greedy forward selection."""
    inputs = Inputs(spark, folder)
    return validation.forward_selection(
        *inputs.training_and(inputs.labelled(GOLD_ROSTER))
    )


def timeline_limit_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gold accuracy for five timeline limits, to show how many posts are worth collecting."""
    inputs = Inputs(spark, folder)
    training = inputs.labelled(TRAINING_ROSTER)
    gold = inputs.labelled(GOLD_ROSTER)
    return experiments.sweep_limits(inputs.corpus, training, gold)


def prediction_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether unlabelled authors get the same prediction from their older and newer posts."""
    inputs = Inputs(spark, folder)
    model = inputs.current_model()
    return experiments.compare_halves(
        inputs.corpus, inputs.listed(INFERENCE_ROSTER), model
    )


def _fit_training_centroids(training: DataFrame) -> Centroids:
    return centroids.fit_centroids(centroids.assemble_vectors(training, "mbti"))


def _predict_gold(spark: SparkSession, folder: str) -> DataFrame:
    training, gold = Inputs(spark, folder).training_and_gold()
    return centroids.assign(gold, _fit_training_centroids(training), "n_posts")
