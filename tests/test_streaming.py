"""Test that streaming results match the batch SQL despite out-of-order input and failures."""

import random
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quillprint import Archive, Corpus, Timeline
from quillprint.columns import POST_COLUMNS
from quillprint.operators.timelines import ROLLING, get_public_accounts
from quillprint.queries.inputs import Inputs
from quillprint.sources.files import read_file_stream
from quillprint.sources.models import read_model
from quillprint.sources.tables import KeyedTable
from quillprint.streaming.activity import TypeActivityStream
from quillprint.streaming.records import PostLineStream, ProfileStream
from quillprint.streaming.rosters import ModelStream, RosterFileStream
from quillprint.streaming.timelines import EngagementStream, PredictionStream
from tests.awkward import MALFORMED_LINES
from tests.builders import (
    append_parquet_file,
    post,
    profile,
    collect_sorted_rows,
    write_archive,
)
from tests.expected import assert_same_table, expected


@pytest.fixture
def inputs(spark, awkward_archive):
    return Inputs(spark, awkward_archive)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def feed(spark, awkward_archive, tmp_path, monkeypatch):
    """Stream a table in two batches, failing and retrying the second after each write in turn."""

    def run_stream(job, table_name, condition="true"):
        rows = pq.read_table(
            Path(awkward_archive) / f"{table_name}.parquet"
        ).to_pylist()
        random.Random(3).shuffle(rows)
        append_parquet_file(tmp_path, table_name, rows[::2])
        stream = Archive(spark, str(tmp_path)).stream(table_name).filter(condition)
        job.catch_up(stream)
        append_parquet_file(tmp_path, table_name, rows[1::2])
        original_write = KeyedTable._write
        for fail_after in count(1):
            write_counter = count(1)

            def write_then_fail(*args, **kwargs):
                original_write(*args, **kwargs)
                if next(write_counter) == fail_after:
                    raise RuntimeError("stopped")

            with monkeypatch.context() as patch:
                patch.setattr(KeyedTable, "_write", write_then_fail)
                try:
                    result = job.catch_up(stream)
                except StreamingQueryException as error:
                    assert "RuntimeError: stopped" in str(error)
                else:
                    assert fail_after > 1
                    return result

    return run_stream


@pytest.fixture
def check(awkward_archive):
    return lambda df, report_name: assert_same_table(
        df.toArrow(), expected(awkward_archive, report_name)
    )


def test_post_lines(spark, folder, feed, check):
    job = PostLineStream(spark, folder)
    check(feed(job, "post_lines").select(*POST_COLUMNS, "line_id"), "stream_post_lines")
    assert job.quarantine.read().count() == len(MALFORMED_LINES)


def test_profiles(spark, folder, feed, check):
    check(feed(ProfileStream(spark, folder), "profiles"), "stream_profiles")


def test_engagement(inputs, folder, feed, check):
    job = EngagementStream(Corpus.from_archive(inputs.archive, ROLLING), folder)
    check(feed(job, "posts"), "stream_engagement_features")


def test_predictions(inputs, folder, feed, check):
    corpus = Corpus.from_archive(inputs.archive, ROLLING)
    job = PredictionStream(corpus, inputs.current_model(), folder)
    check(feed(job, "posts"), "stream_live_predictions")


def test_roster_files(inputs, folder, feed, check):
    job = RosterFileStream(inputs.corpus, inputs.current_model(), folder)
    check(feed(job, "roster_files"), "stream_score_roster_files")
    audit = expected(inputs.archive.folder, "audit_roster_files").to_pylist()
    assert collect_sorted_rows(job.quarantine.read(), "file_name", "status") == sorted(
        (row["file_name"], row["status"]) for row in audit if row["status"] != "ok"
    )


def test_streams_roster_files_from_directory(spark, inputs, tmp_path, folder):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "new ü.json").write_text('{"0":\n{"user_id": 999}}')
    job = RosterFileStream(inputs.corpus, inputs.current_model(), folder)
    predictions = job.catch_up(read_file_stream(spark, str(input_dir)))
    assert collect_sorted_rows(predictions) == [
        ("new ü.json", 999, None, None, "unavailable")
    ]


def test_model(spark, inputs, folder, feed, check):
    job = ModelStream(inputs.corpus, folder, f"{folder}/model.tsv")
    model = feed(job, "roster", "roster_name = 'corpus'")
    check(model, "stream_model_update")
    check(read_model(spark, f"{folder}/model.tsv"), "train_model")


def test_model_drops_label_with_no_remaining_authors(spark, tmp_path, folder):
    posts = [post(n, n, favorite_count=10 * n) for n in (1, 2, 3)]
    archive = Archive(
        spark, write_archive(tmp_path, posts=posts, profiles=map(profile, (1, 2, 3)))
    )
    job = ModelStream(Corpus.from_archive(archive), folder, f"{folder}/model.tsv")

    def process_batch(*roster_entries):
        append_parquet_file(tmp_path, "roster", roster_entries)
        return collect_sorted_rows(
            job.catch_up(archive.stream("roster")), "mbti", "authors", "favs"
        )

    assert process_batch((1, "A"), (2, "A"), (3, "B")) == [("A", 2, 15), ("B", 1, 30)]
    assert process_batch((1, "A"), (2, "B"), (3, "A")) == [("A", 1, 10)]


def test_type_activity(inputs, folder, feed, check):
    labels = inputs.labelled("corpus").join(
        get_public_accounts(inputs.profiles()), "user_id"
    )
    check(feed(TypeActivityStream(labels, folder), "posts"), "stream_type_activity")


def test_author_is_excluded_while_timeline_has_only_reposts(spark, tmp_path, folder):
    archive = Archive(
        spark, write_archive(tmp_path, profiles=[profile(1)], posts=[post(1, 1)])
    )
    corpus = Corpus.from_archive(archive, Timeline(limit=1, cutoff=None))

    def process_batch(*posts):
        append_parquet_file(tmp_path, "posts", posts)
        features = EngagementStream(corpus, folder).catch_up(archive.stream("posts"))
        return collect_sorted_rows(features, "user_id", "favs")

    assert process_batch() == [(1, 0)]
    assert (
        process_batch(post(2, 1, repost=True), post(1, 1, fetched=1, favorite_count=5))
        == []
    )
    assert process_batch(post(2, None, fetched=1)) == [(1, 5)]
