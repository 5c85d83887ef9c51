"""Classifier jobs: split, train, predict and evaluate, and the three modes that combine them.

A roster is a DataFrame with ``user_id`` and, where labels are needed, ``mbti``, or the path of
keyed JSON files. A model is a DataFrame or the path of a TSV file. Every job can be rerun after
an interruption and overwrites the output of the earlier run.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from quillprint.columns import AUTHOR_COLUMNS, FEATURES
from quillprint.errors import InputError
from quillprint.functions import named_columns
from quillprint.functions.numbers import round_half_even
from quillprint.operators import centroids, splits
from quillprint.operators.evaluation import compute_metrics
from quillprint.operators.rosters import (
    resolve_author_labels,
    labelled_authors,
    get_distinct_authors,
    find_rejected_roster_entries,
)
from quillprint.operators.skew import with_sorted_position
from quillprint.operators.validation import predict_with_models
from quillprint.plans.corpus import Cohort, Corpus
from quillprint.session import materialize
from quillprint.sources import models, predictions, rosters
from quillprint.sources.files import require_extension
from quillprint.sources.outputs import publishing, write_tables

log = logging.getLogger(__name__)

Roster = DataFrame | str
Model = DataFrame | str


@dataclass(frozen=True)
class Split:
    """A saved dataset split: each author's assigned subset, and each subset's roster path."""

    authors: DataFrame
    paths: dict[str, str]


@dataclass(frozen=True)
class Evaluation:
    """A model, its saved predictions for labelled authors, and their evaluation metrics."""

    model: DataFrame
    predictions: DataFrame
    gold_authors: int
    scored: int
    correct: int
    accuracy: float
    mean_error: float
    trained: int | None = None

    def totals(self) -> dict[str, int | float | None]:
        """Return the counts and metrics, plus the model's number of ``labels``."""
        table_fields = ("model", "predictions")
        metrics = {
            name: value
            for name, value in vars(self).items()
            if name not in table_fields
        }
        return metrics | {"labels": self.model.count()}


def split_roster(
    spark: SparkSession,
    roster: Roster,
    output_dir: str,
    seed: int = splits.SEED,
    quarantine: str | None = None,
) -> Split:
    """Split labelled authors about 60:19:21, stratified by label, and write a roster per subset."""
    authors = materialize(labelled_authors(resolve_roster(spark, roster, quarantine)))
    split = materialize(splits.stratified_split(authors, seed=seed))
    sizes = dict.fromkeys(splits.SPLIT_NAMES, 0) | dict(
        split.groupBy("split").count().collect()
    )
    total = sum(sizes.values())
    shares = ", ".join(
        f"{name} {size / max(total, 1):.2%}" for name, size in sizes.items()
    )
    log.info("Split %d authors: %s.", total, shares)
    with publishing(spark, output_dir, sizes=sizes) as staging_dir:
        rosters.write_rosters(split, "split", sizes, staging_dir)
    return Split(
        split, {name: f"{output_dir}/{name}{rosters.ENDING}" for name in sizes}
    )


@dataclass(frozen=True)
class Classifier:
    """Trains and applies nearest-centroid models over the given ``features`` of a corpus.

    The features may include the columns of ``extra``, a table with one row per ``user_id``.
    Rejected roster files and dropped authors are logged. If ``quarantine`` is set, they are written
    there with their reasons, as are the roster entries of authors with conflicting labels.
    """

    corpus: Corpus
    features: Sequence[str] = FEATURES
    extra: DataFrame | None = None
    quarantine: str | None = None

    def __post_init__(self) -> None:
        available = {*FEATURES, *(() if self.extra is None else self.extra.columns)}
        if unknown := [name for name in self.features if name not in available]:
            raise InputError(f"No table offers the features {', '.join(unknown)}.")

    def author_features(self, roster: Roster) -> DataFrame:
        """Return ``user_id``, ``description`` and the 22 features for a roster's usable authors."""
        (cohort,) = self._extract(
            listed=get_distinct_authors(self._roster(roster, "listed"))
        )
        return cohort.required().selectExpr(*AUTHOR_COLUMNS)

    def train(self, roster: Roster, model_path: str) -> DataFrame:
        """Fit a model on the roster's labelled authors, save it and return the saved copy."""
        validate_paths([roster], model_path)
        (training,) = self._extract(training=self._labelled(roster, "training"))
        return self._fit(training, model_path)

    def predict(self, roster: Roster, model: Model, output_path: str) -> DataFrame:
        """Predict and save a type for each usable author, with the ``gold`` label if available."""
        validate_paths([roster], model, output_path)
        model = self._model(model)
        entries = self._roster(roster, "listed")
        has_labels = (
            "mbti" in entries.columns
            and not entries.filter("mbti IS NOT NULL").isEmpty()
        )
        authors = (
            resolve_author_labels(entries)
            if has_labels
            else get_distinct_authors(entries)
        )
        (cohort,) = self._extract(listed=authors)
        return self._predict(cohort, model, output_path)

    def predict_in_order(
        self, roster_path: str, model: Model, output_path: str
    ) -> DataFrame:
        """Predict from one roster file of any size and write one TSV file in roster order.

        Usable authors get a zero-based ``row_index``. An invalid roster fails before any output.
        """
        validate_paths([roster_path], model, output_path)
        model_centroids = centroids.model_to_centroids(
            self._model(model), self.features
        )
        entries = rosters.read_roster_strict(self.corpus.spark, roster_path)
        (cohort,) = self._extract(
            listed=resolve_author_labels(entries, place="min(place)")
        )
        predicted = centroids.assign(
            self._authors(cohort), model_centroids, "place", features=self.features
        )
        indexed = with_sorted_position(
            predicted.selectExpr("*", "0 AS file"), "file", ["place"]
        )
        indexed = materialize(
            indexed.selectExpr(
                "position AS row_index", "user_id", "prediction", "gold", "error"
            )
        )
        predictions.write_numbered_predictions(indexed, output_path)
        log.info("Wrote the predictions to %s.", output_path)
        return indexed

    def evaluate(self, gold: Roster, model: Model, output_path: str) -> Evaluation:
        """Predict the labelled authors of ``gold``, save the predictions and score them."""
        validate_paths([gold], model, output_path)
        model = self._model(model)
        (cohort,) = self._extract(gold=self._labelled(gold, "gold"))
        return self._evaluate(cohort, model, output_path)

    def train_evaluate(
        self, roster: Roster, model_path: str, gold: Roster, output_path: str
    ) -> Evaluation:
        """Train on one roster and evaluate the saved model on another, reading posts once."""
        validate_paths([roster, gold], model_path, output_path)
        training, held_out = self._extract(
            training=self._labelled(roster, "training"),
            gold=self._labelled(gold, "gold"),
        )
        held_out.required()
        model = self._fit(training, model_path)
        return self._evaluate(held_out, model, output_path, trained=training.n_usable)

    def split_train_evaluate(
        self,
        roster: Roster,
        model_path: str,
        output_dir: str,
        seed: int = splits.SEED,
        eval_split: Literal["test", "validation"] = "test",
    ) -> tuple[Split, Evaluation]:
        """Split a roster into ``output_dir``, fit the train split and evaluate on ``eval_split``.

        Splitting precedes feature extraction, so unusable authors are still assigned to a split.
        """
        validate_paths([roster], model_path)
        entries = self._roster(roster, "split")
        split = split_roster(self.corpus.spark, entries, f"{output_dir}/split", seed)
        output_path = (
            f"{output_dir}/{eval_split}_predictions{predictions.PREDICTIONS_EXTENSION}"
        )
        train_path = split.paths["train"]
        eval_path = split.paths[eval_split]
        return split, self.train_evaluate(
            train_path, model_path, eval_path, output_path
        )

    def train_predict(
        self,
        roster: Roster,
        model_path: str,
        gold: Roster,
        listed: Roster | None,
        output_path: str,
    ) -> DataFrame:
        """Train, then predict the labelled authors of ``gold`` and all authors in ``listed``.

        Posts are read once. Returns a row per ``role`` (training, gold or listed) and author, with
        the label, the features or the drop ``reason``, and the saved prediction.
        """
        validate_paths([roster, gold, listed], model_path, output_path)
        authors = {
            "training": self._labelled(roster, "training"),
            "gold": self._labelled(gold, "gold"),
        }
        if listed is not None:
            unlabelled = get_distinct_authors(self._roster(listed, "listed"))
            authors["listed"] = unlabelled.selectExpr(
                "*", "CAST(NULL AS string) AS mbti"
            )
        training, *target_cohorts = self._extract(**authors)
        combined_targets = Cohort.together(target_cohorts)
        combined_targets.required()
        model = centroids.model_to_centroids(
            self._fit(training, model_path), self.features
        )
        predicted = (
            centroids.assign(
                self._authors(cohort), model, features=self.features
            ).selectExpr(f"'{cohort.name}' AS role", "*")
            for cohort in target_cohorts
            if cohort.n_usable
        )
        saved_predictions = self._store(
            reduce(DataFrame.unionByName, predicted), output_path
        )
        _log_metrics(saved_predictions.filter("role = 'gold'"))
        combined = Cohort.together([training, *target_cohorts])
        all_authors = combined.usable.unionByName(
            combined.dropped, allowMissingColumns=True
        )
        return all_authors.join(
            saved_predictions.drop("gold"), ["role", "user_id"], "left"
        )

    def compare_models(
        self, gold: Roster, saved_models: DataFrame, output_path: str
    ) -> DataFrame:
        """Evaluate each ``file_name`` from ``read_models`` in one pass and save the predictions."""
        validate_paths([gold], saved_models, output_path)
        (cohort,) = self._extract(gold=self._labelled(gold, "gold"))
        predicted = materialize(
            predict_with_models(self._authors(cohort), saved_models, self.features)
        )
        predictions.write_predictions(predicted, output_path, "file_name")
        label_counts = saved_models.groupBy("file_name").agg(
            *named_columns(labels="count(*)")
        )
        return label_counts.join(compute_metrics(predicted, "file_name"), "file_name")

    def _extract(self, **authors: DataFrame) -> list[Cohort]:
        cohorts = self.corpus.extract(**authors)
        if path := self._quarantine("authors"):
            write_tables(path, dropped=Cohort.together(cohorts).dropped)
        return cohorts

    def _roster(self, roster: Roster, role: str) -> DataFrame:
        return resolve_roster(
            self.corpus.spark, roster, self._quarantine(f"{role}-files")
        )

    def _quarantine(self, name: str) -> str | None:
        return self.quarantine and f"{self.quarantine}/{name}"

    def _labelled(self, roster: Roster, role: str) -> DataFrame:
        entries = self._roster(roster, role)
        if path := self._quarantine(f"{role}-listings"):
            write_tables(path, rejected=find_rejected_roster_entries(entries))
        return labelled_authors(entries)

    def _model(self, model: Model) -> DataFrame:
        if isinstance(model, str):
            return models.read_model(self.corpus.spark, model, self.features)
        centroids.validate_model(model, self.features)
        return model

    def _authors(self, cohort: Cohort) -> DataFrame:
        usable = cohort.required()
        if self.extra is None:
            return usable
        extra_features = [name for name in self.extra.columns if name in self.features]
        rounded_cols = named_columns(
            **{name: round_half_even(f"double(`{name}`)") for name in extra_features}
        )
        return usable.join(
            self.extra.select("user_id", *rounded_cols), "user_id", "left"
        )

    def _fit(self, training: Cohort, model_path: str) -> DataFrame:
        models.write_model(
            centroids.fit(self._authors(training), self.features), model_path
        )
        log.info("Wrote the model of %d authors to %s.", training.n_usable, model_path)
        return self._model(model_path)

    def _predict(self, cohort: Cohort, model: DataFrame, output_path: str) -> DataFrame:
        predicted = centroids.predict(self._authors(cohort), model, self.features)
        return self._store(predicted, output_path)

    def _store(self, predicted: DataFrame, output_path: str) -> DataFrame:
        predictions.write_predictions(predicted, output_path)
        log.info("Wrote the predictions to %s.", output_path)
        return predictions.read_predictions(self.corpus.spark, output_path)

    def _evaluate(
        self,
        gold: Cohort,
        model: DataFrame,
        output_path: str,
        trained: int | None = None,
    ) -> Evaluation:
        predicted = self._predict(gold, model, output_path)
        metrics = _log_metrics(predicted)
        return Evaluation(model, predicted, gold.n_listed, **metrics, trained=trained)


def _log_metrics(predicted: DataFrame) -> dict:
    metrics = compute_metrics(predicted).first()
    if metrics.scored:
        log.info(
            "Accuracy %.4f, mean error %.5f.", metrics.accuracy, metrics.mean_error
        )
    return metrics.asDict()


def resolve_roster(
    spark: SparkSession, roster: Roster, quarantine: str | None = None
) -> DataFrame:
    """Return a roster's entries, reading them from files if ``roster`` is a path."""
    return (
        rosters.read_roster(spark, roster, quarantine)
        if isinstance(roster, str)
        else roster
    )


def validate_paths(
    input_rosters: list[Roster | None],
    model: Model | None,
    output_path: str | None = None,
) -> None:
    """Fail fast if a path has the wrong file extension."""
    checks = [(roster, rosters.ENDING, "roster") for roster in input_rosters]
    checks += [
        (model, models.MODEL_EXTENSION, "model"),
        (output_path, predictions.PREDICTIONS_EXTENSION, "output"),
    ]
    for path, extension, role in checks:
        if isinstance(path, str):
            require_extension(path, extension, role)
