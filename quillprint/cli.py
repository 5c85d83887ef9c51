"""Command-line interface."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quillprint.errors import InputError
from quillprint.learning.phrases import MIN_TEXTS
from quillprint.learning.raw_text import RawTextAnnotator, load_annotator
from quillprint.operators.annotators import ModelAnnotator
from quillprint.operators.language_models import spacy_model
from quillprint.operators.records import (
    flatten_posts,
    flatten_profiles,
    get_latest_fetches,
)
from quillprint.operators.splits import SEED
from quillprint.operators.timelines import POST_LIMIT, Timeline
from quillprint.plans.annotation import annotate_archive, try_annotator
from quillprint.plans.classifier import Classifier, Evaluation, split_roster
from quillprint.plans.corpus import Corpus
from quillprint.plans.enrichment import enrich, enriched_annotator, mine_stock_phrases
from quillprint.plans.fetching import (
    merge_post_delivery,
    merge_profile_delivery,
    fetch_timelines,
    bootstrap_store,
)
from quillprint.plans.retraining import (
    evaluate_annotator,
    train_annotator,
    retrain_on_deliveries,
)
from quillprint.plans.selection import select_settings
from quillprint.queries.catalogue import REPORTS
from quillprint.session import build_session
from quillprint.sources.archive import Archive
from quillprint.sources.author_store import AuthorStore
from quillprint.sources.deliveries import (
    parse_post_lines,
    parse_profile_lines,
    read_lines,
)
from quillprint.sources.outputs import write_tables


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 2 on invalid input."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quillprint").setLevel(logging.INFO)
    try:
        arguments.run(SparkSession.getActiveSession() or build_session(), arguments)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    return 0


def _train(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Train a model and evaluate it on --gold, or else on a test part split off the roster."""
    classifier = _build_classifier(spark, arguments)
    roster_path = arguments.roster
    model_path = arguments.model
    if arguments.gold:
        predictions_path = f"{arguments.output}/gold_predictions.tsv"
        _print_evaluation(
            classifier.train_evaluate(
                roster_path, model_path, arguments.gold, predictions_path
            )
        )
    else:
        _print_evaluation(
            classifier.split_train_evaluate(
                roster_path, model_path, arguments.output, arguments.seed
            )[1]
        )


def _predict(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Predict the type of every usable author of a roster with a stored model."""
    classifier = _build_classifier(spark, arguments)
    predict = classifier.predict_in_order if arguments.one_file else classifier.predict
    predict(arguments.roster, arguments.model, arguments.output)
    print(arguments.output)


def _update(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge raw deliveries into stored tables, retrain, and predict the gold and listed authors."""
    retrain_on_deliveries(
        _build_classifier(spark, arguments),
        post_lines=arguments.post_lines,
        profile_lines=arguments.profile_lines,
        tables=arguments.tables,
        roster=arguments.roster,
        gold=arguments.gold,
        listed=arguments.listed,
        model_path=arguments.model,
        output_path=arguments.output,
    )
    print(arguments.output)


def _run_tune(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Choose the post limit and the distance on a validation part, and test the choice once."""
    corpus = _load_corpus(spark, arguments)
    predictions_path = f"{arguments.output}/test_predictions.tsv"
    selection = select_settings(
        corpus,
        arguments.roster,
        arguments.output,
        predictions_path,
        seed=arguments.seed,
    )
    for name, value in (
        vars(selection.winner) | {"test_accuracy": selection.test_accuracy}
    ).items():
        print(f"{name}\t{value}")


def _train_annotator(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Learn an annotator from the archive's annotated posts, for use with --annotator."""
    posts = Archive(spark, arguments.archive).table("tagged_posts")
    train_posts, test_posts = (
        posts.filter(f"subset_name = '{name}'") for name in ("train", "test")
    )
    if arguments.boundaries:
        _, scores = try_annotator(
            RawTextAnnotator.fit(train_posts).save(arguments.output), test_posts
        )
    else:
        scores = evaluate_annotator(
            train_annotator(train_posts, arguments.output), test_posts
        ).deviations
    for name, score in scores.items():
        print(f"{name}\t{score}")


def _annotate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Store every post with its annotated tokens, and each author's linguistic features."""
    annotator = load_annotator(spark, arguments.annotator)
    if not isinstance(annotator, RawTextAnnotator):
        raise InputError(
            "Annotating raw text needs an annotator learned with --boundaries."
        )
    fetched_posts = flatten_posts(Archive(spark, arguments.archive).table("posts"))
    annotate_archive(
        annotator, get_latest_fetches(fetched_posts, "post_id"), arguments.output
    )
    print(arguments.output)


def _enrich(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Extend the lexicon and mine a gazetteer from the archive's posts, for use with --enriched."""
    archive = Archive(spark, arguments.archive)
    posts = get_latest_fetches(flatten_posts(archive.table("posts")), "post_id").filter(
        "NOT is_repost"
    )
    tagged_posts = archive.optional_table("tagged_posts")
    enrich(posts, archive.table("lexicon"), arguments.output, tagged_posts)
    print(arguments.output)


def _phrases(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Mine the phrases that recur in the posts, and measure how much each author relies on them."""
    fetched_posts = flatten_posts(Archive(spark, arguments.archive).table("posts"))
    posts = get_latest_fetches(fetched_posts, "post_id").filter("NOT is_repost")
    mine_stock_phrases(posts, arguments.output, arguments.min_texts)
    print(arguments.output)


def _store(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Store the archive by author unless that is done, and merge a --delivery and --lookups."""
    store = AuthorStore(spark, arguments.store)
    bootstrap_store(store, Archive(spark, arguments.archive))
    if arguments.delivery:
        merge_post_delivery(
            store, parse_post_lines(read_lines(spark, arguments.delivery))
        )
    if arguments.lookups:
        merge_profile_delivery(
            store, parse_profile_lines(read_lines(spark, arguments.lookups))
        )
    if arguments.compact:
        store.compact()
    print(arguments.store)


def _fetch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Fetch the timelines of a roster's public authors from a store, and keep them as Parquet."""
    profiles = None
    if not AuthorStore(spark, arguments.store).profiles.exists():
        profiles = flatten_profiles(Archive(spark, arguments.archive).table("profiles"))
    limit = arguments.limit or None
    cutoff = arguments.cutoff or None
    posts = fetch_timelines(
        spark, arguments.store, arguments.roster, limit, cutoff, profiles
    )
    write_tables(arguments.output, posts=posts)
    print(arguments.output)


def _evaluate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Score a stored model on a labelled roster."""
    classifier = _build_classifier(spark, arguments)
    _print_evaluation(
        classifier.evaluate(arguments.roster, arguments.model, arguments.output)
    )


def _features(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Store the feature table of a roster's authors as Parquet."""
    features = _build_classifier(spark, arguments).author_features(arguments.roster)
    write_tables(arguments.output, features=features)
    print(arguments.output)


def _split_roster(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Split a labelled roster into train, validation and test rosters."""
    split = split_roster(spark, arguments.roster, arguments.output, arguments.seed)
    print(*split.paths.values(), sep="\n")


def _run_report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run one of the ready-made reports and store its rows as Parquet."""
    report = REPORTS[arguments.name](spark, arguments.archive)
    write_tables(arguments.output, **{arguments.name: report})
    print(arguments.output)


def _build_classifier(spark: SparkSession, arguments: argparse.Namespace) -> Classifier:
    quarantine_path = (
        arguments.quarantine or f"{arguments.output.rstrip('/')}.quarantine"
    )
    return Classifier(
        _load_corpus(spark, arguments, arguments.limit or None),
        quarantine=quarantine_path,
    )


def _load_corpus(
    spark: SparkSession, arguments: argparse.Namespace, limit: int | None = None
) -> Corpus:
    timeline = Timeline(limit, arguments.cutoff or None)
    annotator = None
    if sum(map(bool, (arguments.annotator, arguments.enriched, arguments.spacy))) > 1:
        raise InputError("Choose one of --annotator, --enriched and --spacy.")
    if arguments.annotator:
        annotator = load_annotator(spark, arguments.annotator)
    elif arguments.enriched:
        annotator = enriched_annotator(spark, arguments.enriched)
    elif arguments.spacy:
        annotator = ModelAnnotator(spacy_model(arguments.spacy))
    archive = Archive(spark, arguments.archive)
    return Corpus.from_archive(archive, timeline, annotator, arguments.store)


def _print_evaluation(evaluation: Evaluation) -> None:
    for name, value in evaluation.totals().items():
        if value is not None:
            print(f"{name}\t{value}")


_ARGUMENTS = {
    "archive": {
        "help": "folder of Parquet tables: posts, profiles; lexicon, gazetteer if any"
    },
    "post_lines": {
        "help": "delivered posts: JSON Lines files, or a .parquet table of lines"
    },
    "profile_lines": {"help": "delivered account lookups, likewise"},
    "tables": {
        "help": "folder of the merged tables; the first run fills it from the archive"
    },
    "store": {"help": "folder of the posts and profiles stored by author"},
    "annotator": {"help": "folder written by learn --boundaries"},
    "gold": {"help": "labelled roster to predict and evaluate"},
    "roster": {"help": "keyed JSON file, folder or glob, ending in .json"},
    "model": {"help": "model file, ending in .tsv"},
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "output": {"help": "where to write; a path for predictions ends in .tsv"},
    "--gold": {"help": "labelled roster to evaluate on"},
    "--seed": {"type": int, "default": SEED, "help": "seed of the split"},
    "--limit": {
        "type": int,
        "default": POST_LIMIT,
        "help": "newest posts per author; 0 for all",
    },
    "--cutoff": {"type": int, "help": "ignore posts with a greater id"},
    "--listed": {"help": "unlabelled roster to predict as well"},
    "--annotator": {
        "help": "annotate with what the learn command stored in this folder"
    },
    "--enriched": {
        "help": "annotate with what the enrich command stored in this folder"
    },
    "--boundaries": {
        "action": "store_true",
        "help": "learn token and sentence boundaries too",
    },
    "--store": {
        "help": "take posts and profiles from this store instead of the archive"
    },
    "--delivery": {
        "help": "delivered posts: JSON Lines files, or a .parquet table of lines"
    },
    "--lookups": {"help": "delivered account lookups, likewise"},
    "--min-texts": {
        "type": int,
        "default": MIN_TEXTS,
        "help": "texts that must share a phrase",
    },
    "--compact": {
        "action": "store_true",
        "help": "rewrite all layers of the store as one",
    },
    "--one-file": {
        "action": "store_true",
        "help": "from one roster file to one TSV, in order",
    },
    "--spacy": {
        "help": "annotate with this spaCy pipeline instead of lexicon and gazetteer"
    },
    "--quarantine": {
        "help": "folder for rejected files and dropped authors; OUTPUT.quarantine"
    },
}
_CORPUS_OPTIONS = ("--cutoff", "--store", "--annotator", "--enriched", "--spacy")
_EXTRACTION_OPTIONS = ("--limit", *_CORPUS_OPTIONS, "--quarantine")
_UPDATE_ARGUMENTS = (
    "archive",
    "post_lines",
    "profile_lines",
    "tables",
    "roster",
    "gold",
    "model",
    "output",
)
_COMMANDS = {
    "train": (
        _train,
        "archive",
        "roster",
        "model",
        "output",
        "--gold",
        "--seed",
        *_EXTRACTION_OPTIONS,
    ),
    "predict": (
        _predict,
        "archive",
        "roster",
        "model",
        "output",
        "--one-file",
        *_EXTRACTION_OPTIONS,
    ),
    "evaluate": (
        _evaluate,
        "archive",
        "roster",
        "model",
        "output",
        *_EXTRACTION_OPTIONS,
    ),
    "features": (_features, "archive", "roster", "output", *_EXTRACTION_OPTIONS),
    "update": (_update, *_UPDATE_ARGUMENTS, "--listed", *_EXTRACTION_OPTIONS),
    "tune": (_run_tune, "archive", "roster", "output", "--seed", *_CORPUS_OPTIONS),
    "learn": (_train_annotator, "archive", "output", "--boundaries"),
    "annotate": (_annotate, "archive", "annotator", "output"),
    "enrich": (_enrich, "archive", "output"),
    "phrases": (_phrases, "archive", "output", "--min-texts"),
    "store": (_store, "archive", "store", "--delivery", "--lookups", "--compact"),
    "fetch": (_fetch, "archive", "store", "roster", "output", "--limit", "--cutoff"),
    "split": (_split_roster, "roster", "output", "--seed"),
    "report": (_run_report, "archive", "name", "output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "quillprint", description="Profile authors from their posts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *argument_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument_name in argument_names:
            subparser.add_argument(argument_name, **_ARGUMENTS[argument_name])
    return parser
