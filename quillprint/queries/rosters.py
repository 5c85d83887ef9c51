"""Roster and model file reports: reading, validation and splitting."""

from pyspark.sql import DataFrame, SparkSession

from quillprint.operators import rosters, splits, timelines
from quillprint.operators.rosters import TRAINING_ROSTER
from quillprint.plans import classifier
from quillprint.queries.inputs import Inputs
from quillprint.session import materialize
from quillprint.sources.files import read_files, with_original_names
from quillprint.sources.models import parse_model_files
from quillprint.sources.outputs import write_tables
from quillprint.sources.rosters import (
    parse_roster_files,
    explode_roster_entries,
    validate_roster_files,
)

_LISTING = ("roster_name", "user_id")


def audit_roster_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each roster file's validation status and entry count, quarantining invalid files."""
    inputs = Inputs(spark, folder)
    parsed = validate_roster_files(inputs.table("roster_files"), inputs.quarantine)
    return parsed.selectExpr(
        "file_name", "roster_name", "status", "bigint(array_size(entries)) AS entries"
    )


def read_roster_files(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack the roster files to a directory and read the entries of all valid files."""
    inputs = Inputs(spark, folder)
    parsed = validate_roster_files(read_files(spark, inputs.unpack_rosters()))
    named_files = with_original_names(
        parsed, inputs.table("roster_files").drop("content")
    )
    return explode_roster_entries(named_files).select(
        "file_name", "entry_key", "roster_name", "user_id", "mbti"
    )


def audit_model_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each model file's format and features, returning its status and label count."""
    parsed = parse_model_files(Inputs(spark, folder).table("model_files"))
    return parsed.selectExpr(
        "file_name", "status", "bigint(array_size(centroids)) AS labels"
    )


def read_model_files(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack the model files to a directory and read the centroids of all valid files."""
    return Inputs(spark, folder).stored_models()


def labelled_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return one label per roster and author, quarantining conflicts and entries without an ID."""
    inputs = Inputs(spark, folder)
    rejected_entries = rosters.find_rejected_roster_entries(inputs.roster(), _LISTING)
    write_tables(inputs.quarantine, listings=rejected_entries)
    return rosters.labelled_authors(inputs.roster(), _LISTING)


def roster_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Find authors with duplicate, conflicting, missing or unknown labels, or train/test leakage."""
    return rosters.roster_issues(Inputs(spark, folder).roster())


def dropped_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the roster authors excluded from feature extraction, with the drop reason."""
    inputs = Inputs(spark, folder)
    return timelines.with_drop_reason(
        inputs.listed(), inputs.profiles(), inputs.retained_posts()
    ).filter("reason IS NOT NULL")


def roster_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count kept and dropped authors per roster and label, to check if drops skew class balance."""
    inputs = Inputs(spark, folder)
    authors = rosters.resolve_author_labels(inputs.roster(), _LISTING)
    return rosters.roster_coverage(
        timelines.with_drop_reason(authors, inputs.profiles(), inputs.retained_posts())
    )


def split_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Split the training roster files into train, validation and test sets, and write each split."""
    inputs = Inputs(spark, folder)
    (path,) = inputs.roster_paths(TRAINING_ROSTER)
    return classifier.split_roster(spark, path, f"{inputs.workspace}/split").authors


def split_proportions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual train, validation and test split sizes, per label and overall."""
    files = (
        Inputs(spark, folder)
        .table("roster_files")
        .filter(f"roster_name = '{TRAINING_ROSTER}'")
    )
    authors = materialize(
        rosters.labelled_authors(explode_roster_entries(parse_roster_files(files)))
    )
    return splits.split_proportions(splits.stratified_split(authors))
