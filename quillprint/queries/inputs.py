"""Input loading for reports that run against an archive directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quillprint.functions import quoted
from quillprint.operators.entities import Gazetteer
from quillprint.operators.lexicon import Lexicon
from quillprint.operators.records import (
    flatten_posts,
    flatten_profiles,
    get_latest_fetches,
)
from quillprint.operators.rosters import (
    GOLD_ROSTER,
    INFERENCE_ROSTER,
    TRAINING_ROSTER,
    labelled_authors,
    get_distinct_authors,
)
from quillprint.operators.skew import repartition_small_input
from quillprint.operators.timelines import (
    SNAPSHOT,
    get_latest_posts,
    get_public_accounts,
    retained_posts,
)
from quillprint.plans.corpus import Corpus
from quillprint.session import create_scratch_dir
from quillprint.sources import rosters
from quillprint.sources.archive import Archive
from quillprint.sources.files import read_files, unpack_files, with_original_names
from quillprint.sources.filesystem import FileSystem
from quillprint.sources.models import parse_single_model, load_valid_models

CURRENT_MODEL_FILE = "model.tsv"
ROLE_TO_ROSTER_EXPR = f"map('training', '{TRAINING_ROSTER}', 'gold', '{GOLD_ROSTER}', 'listed', '{INFERENCE_ROSTER}')[role]"


class Inputs:
    """Provides a report's input DataFrames, loaded from an archive, and its output paths."""

    def __init__(self, spark: SparkSession, folder: str):
        self.archive = Archive(spark, folder)
        self.table = self.archive.table

    @cached_property
    def workspace(self) -> str:
        """Scratch directory for this report's outputs, created on first access."""
        return create_scratch_dir(self.archive.spark, "report")

    @property
    def model_path(self) -> str:
        """Output path for the trained model."""
        return f"{self.workspace}/model.tsv"

    @property
    def output_path(self) -> str:
        """Output path for predictions."""
        return f"{self.workspace}/predictions.tsv"

    @property
    def quarantine(self) -> str:
        """Output path for rejected records."""
        return f"{self.workspace}/quarantine"

    @cached_property
    def corpus(self) -> Corpus:
        """Corpus of posts and profiles, using the standard snapshot and the archive's annotator."""
        return Corpus.from_archive(self.archive, SNAPSHOT)

    def posts(self) -> DataFrame:
        """Return flattened posts, deduplicated to the latest fetch of each post."""
        return get_latest_fetches(flatten_posts(self.table("posts")), "post_id")

    def original_posts(self) -> DataFrame:
        """Return deduplicated posts, excluding reposts."""
        return self.posts().filter("NOT is_repost")

    def profiles(self) -> DataFrame:
        """Return flattened profiles, deduplicated to the latest fetch of each account."""
        return get_latest_fetches(flatten_profiles(self.table("profiles")), "user_id")

    def retained_posts(self) -> DataFrame:
        """Return the posts retained for each public account under the standard snapshot."""
        posts = get_latest_posts(flatten_posts(self.table("posts")))
        return retained_posts(posts, get_public_accounts(self.profiles()), SNAPSHOT)

    def tagged_posts(self, subset: str | None = None) -> DataFrame:
        """Return the hand-annotated posts, optionally filtered to one subset."""
        posts = self.table("tagged_posts")
        return repartition_small_input(
            posts if subset is None else posts.filter(f"subset_name = {quoted(subset)}")
        )

    def lexicon(self) -> Lexicon:
        """Load the archive's lexicon."""
        return Lexicon(self.table("lexicon"))

    def gazetteer(self) -> Gazetteer:
        """Load the archive's gazetteer."""
        return Gazetteer(self.table("gazetteer"))

    def roster(self, roster_name: str | None = None) -> DataFrame:
        """Return roster entries, optionally filtered to one roster."""
        entries = self.table("roster")
        return (
            entries
            if roster_name is None
            else entries.filter(f"roster_name = {quoted(roster_name)}")
        )

    def listed(self, roster_name: str | None = None) -> DataFrame:
        """Return the distinct authors of one roster, or of all rosters by default."""
        return get_distinct_authors(self.roster(roster_name))

    def labelled(self, roster_name: str) -> DataFrame:
        """Return the authors with exactly one label in the given roster."""
        return labelled_authors(self.roster(roster_name))

    def training(self) -> DataFrame:
        """Return the usable training authors with their labels and features."""
        (cohort,) = self.corpus.extract(training=self.labelled(TRAINING_ROSTER))
        return cohort.required()

    def training_and(self, other_authors: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Extract features for the usable training authors and ``other_authors`` in one pass."""
        training, other = self.corpus.extract(
            training=self.labelled(TRAINING_ROSTER), other=other_authors
        )
        return training.required(), other.usable

    def training_and_gold(self) -> tuple[DataFrame, DataFrame]:
        """Extract features for the usable training and gold authors in one pass."""
        training, gold = self.corpus.extract(
            training=self.labelled(TRAINING_ROSTER), gold=self.labelled(GOLD_ROSTER)
        )
        return training.required(), gold.required()

    def current_model(self) -> DataFrame:
        """Load the current model, raising an error if it is missing or invalid."""
        files = self.table("model_files").filter(
            f"file_name = {quoted(CURRENT_MODEL_FILE)}"
        )
        return parse_single_model(files, CURRENT_MODEL_FILE)

    def stored_models(self) -> DataFrame:
        """Return the centroids of all valid model files, with their ``file_name``."""
        files = read_files(self.archive.spark, self.unpack_models())
        file_names = self.table("model_files").select("file_name")
        return load_valid_models(with_original_names(files, file_names))

    def unpack_rosters(self, *roster_names: str) -> str:
        """Unpack the named rosters (default: all) to ``<roster name>.json/``; return the parent path."""
        files = self.table("roster_files")
        if roster_names:
            files = files.filter(
                f"roster_name IN ({', '.join(map(quoted, roster_names))})"
            )
        output_dir = f"{self.workspace}/rosters"
        subdir_expr = f"concat(roster_name, '{rosters.ENDING}') AS folder_name"
        unpack_files(files.selectExpr("*", subdir_expr), output_dir)
        return output_dir

    def roster_paths(self, *roster_names: str) -> list[str]:
        """Unpack the named rosters and return their directories, which may be empty."""
        rosters_dir = self.unpack_rosters(*roster_names)
        paths = [f"{rosters_dir}/{name}{rosters.ENDING}" for name in roster_names]
        for path in paths:
            FileSystem(self.archive.spark, rosters_dir).make_folder(path)
        return paths

    def unpack_models(self) -> str:
        """Unpack the archived model files to a ``models/`` subdirectory; return the parent path."""
        files = self.table("model_files").selectExpr("*", "'models' AS folder_name")
        output_dir = f"{self.workspace}/stored"
        unpack_files(files, output_dir)
        return output_dir
