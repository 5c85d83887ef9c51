"""Tests for feature extraction and monthly snapshots, using hand-computed values."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from quillprint import Archive, Corpus, InputError, Timeline
from quillprint.columns import POST_FEATURES
from quillprint.operators.annotators import ModelAnnotator
from quillprint.operators.language_models import suffix_model
from quillprint.plans import snapshots
from quillprint.sources.filesystem import FileSystem
from tests.builders import post, profile, collect_sorted_rows, table, write_archive

TWO_POSTS_EXPECTED_FEATURES = {
    "hashtags": 1.5,
    "mentions": 0.5,
    "favs": 2.5,
    "rts": 0.5,
    "media_ll": 0.5,
    "url_ll": 0.5,
    "reply_ll": 0.5,
    "tokens_count": 7.5,
    "word_length": 19.0,
    "sent_length": (8 / 3 + 7) / 2,
    "vocab_size": 4.0,
    "tweet_length": 30.0,
    "named_entities": 1.0,
    "question_marks": 0.5,
    "exclamation_marks": 0.5,
    "numbers": 0.5,
    "adjectives": 0.5,
    "emoticons": 0.5,
    "special_characters": 0.5,
}


def make_two_posts(user_id):
    first_metadata = {
        "hashtags": ["a", "b"],
        "user_mentions": ["c"],
        "media": [],
        "retweet_count": 1,
    }
    second_metadata = {
        "hashtags": ["a"],
        "urls": ["u", "v"],
        "in_reply_to_status_id": 77,
    }
    return [
        post(
            user_id * 10,
            user_id,
            "Anna mag schöne Tage! Wirklich? :-)",
            favorite_count=4,
            **first_metadata
        ),
        post(
            user_id * 10 + 1,
            user_id,
            "3,5 Tage in New York ;) 😀",
            favorite_count=1,
            **second_metadata
        ),
    ]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    # Three posts with 7/3 tokens per sentence, averaged over 64 posts, give 0.109375: a rounding tie.
    three_sentence_texts = ["a. b. c d e", "a. b. c d e", "a. b. c d e"]
    texts = enumerate(three_sentence_texts + [None] * 61)
    rounding_tie_posts = [
        post(1000 + n, 3, text, favorite_count=int(n < 3)) for n, text in texts
    ]
    empty_post = post(22, 2, None, entities=None)
    folder = write_archive(
        tmp_path_factory.mktemp("archive"),
        posts=[
            *make_two_posts(1),
            *make_two_posts(2),
            empty_post,
            *rounding_tie_posts,
            post(40, 4),
        ],
        profiles=[
            *map(profile, (1, 2)),
            profile(3, friends_count=1, followers_count=320),
            profile(4, protected=True),
        ],
        lexicon=[
            ("mag", "mögen", "VERB"),
            ("schöne", "schön", "ADJ"),
            ("Tage", "Tag", "NOUN"),
        ],
        gazetteer=enumerate([["Anna"], ["New", "York"], ["York"]]),
    )
    return Corpus.from_archive(Archive(spark, folder))


@pytest.fixture(scope="module")
def features(corpus):
    return {row.user_id: row for row in corpus.features().collect()}


def test_post_features_are_normalized_by_post_count(features):
    assert set(features) == {1, 2, 3}
    expected = [round(value, 5) for value in TWO_POSTS_EXPECTED_FEATURES.values()]
    assert [features[1][name] for name in POST_FEATURES] == expected


def test_empty_post_only_increases_denominator(features):
    expected = [
        round(value * 2 / 3, 5) for value in TWO_POSTS_EXPECTED_FEATURES.values()
    ]
    assert [features[2][name] for name in POST_FEATURES] == expected


def test_features_round_half_to_even(features):
    author = features[3]
    assert (author.followers_friends_ratio, author.favs, author.sent_length) == (
        0.00312,
        0.04688,
        0.10938,
    )


def test_extraction_reports_dropped_authors_and_raises_if_none_remain(corpus, caplog):
    caplog.set_level("INFO", "quillprint")
    partial_result, empty_result = corpus.extract(
        some=table([(1,), (4,)], "user_id bigint"),
        none=table([(4,), (5,)], "user_id bigint"),
    )
    assert collect_sorted_rows(partial_result.required(), "user_id", "n_posts") == [
        (1, 2)
    ]
    assert collect_sorted_rows(empty_result.dropped) == [
        (4, "protected"),
        (5, "unavailable"),
    ]
    assert "1 of 2 some authors remain" in caplog.text
    with pytest.raises(InputError, match="None of the 2"):
        empty_result.required()


def test_model_annotator_can_replace_rule_based_annotator(corpus):
    model_corpus = replace(
        corpus, annotator=ModelAnnotator(suffix_model()), timeline=Timeline(limit=1)
    )
    author = model_corpus.features().filter("user_id = 1").first()
    assert (author.n_posts, author.tokens_count, author.named_entities) == (1, 7.0, 3.0)


def test_interrupted_backfill_preserves_completed_partitions(
    spark, tmp_path, monkeypatch, capsys
):
    posts = [
        post(post_id, 1, text, created_at=datetime(2020, month, 5))
        for post_id, month, text in (
            (1, 1, "a b"),
            (3, 2, "b c"),
            (4, 4, "d"),
            (2, 5, "e f g"),
        )
    ]
    folder = write_archive(tmp_path, posts=posts, profiles=[profile(1)])
    corpus = Corpus.from_archive(Archive(spark, folder))
    path = str(tmp_path / "snapshots")
    original_move = FileSystem.move

    def interrupt_april_move(fs, source, target):
        if target.endswith("2020-04-01"):
            raise KeyboardInterrupt
        original_move(fs, source, target)

    def get_file_mtimes():
        return {
            (file, file.stat().st_mtime_ns)
            for file in tmp_path.glob("snapshots/*/*.parquet")
        }

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(FileSystem, "move", interrupt_april_move)
        snapshots.backfill_snapshots(corpus, path, limit=2)
    mtimes_before_resume = get_file_mtimes()
    backfilled_months = snapshots.backfill_snapshots(corpus, path, limit=2)
    assert (
        backfilled_months == [date(2020, 4, 1), date(2020, 5, 1)]
        and set() < mtimes_before_resume < get_file_mtimes()
    )
    snapshots_df = snapshots.read_snapshots(spark, path)
    snapshots_df.filter("month_start = '2020-02-01'").explain()
    assert "PartitionFilters: [isnotnull(month_start" in capsys.readouterr().out
    assert collect_sorted_rows(
        snapshots_df, "month_start", "tokens_count", "vocab_size"
    ) == [
        (date(2020, 1, 1), 2.0, 2.0),
        (date(2020, 2, 1), 2.0, 1.5),
        (date(2020, 4, 1), 1.5, 1.5),
        (date(2020, 5, 1), 1.5, 1.5),
    ]


def test_backfill_interrupted_during_compute_preserves_earlier_batches(
    spark, tmp_path, monkeypatch
):
    posts = [post(month, 1, created_at=datetime(2020, month, 5)) for month in (1, 2, 3)]
    archive = Archive(
        spark, write_archive(tmp_path, posts=posts, profiles=[profile(1)])
    )
    corpus = Corpus.from_archive(archive)
    path = str(tmp_path / "snapshots")
    original_month_end_features = snapshots.month_end_features

    def interrupt_march_batch(corpus, months, limit):
        if date(2020, 3, 1) in months:
            raise KeyboardInterrupt
        return original_month_end_features(corpus, months, limit)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(snapshots, "month_end_features", interrupt_march_batch)
        snapshots.backfill_snapshots(corpus, path, months_per_job=2)
    assert snapshots.backfill_snapshots(corpus, path) == [date(2020, 3, 1)]
    assert collect_sorted_rows(snapshots.read_snapshots(spark, path), "n_posts") == [
        (1,),
        (2,),
        (3,),
    ]


def test_month_end_features_handles_ranges_requiring_multiple_passes(spark, tmp_path):
    months = [date(2020 + n // 12, 1 + n % 12, 1) for n in range(70)]
    posts = [
        post(
            n, 1, created_at=datetime(month.year, month.month, 5), favorite_count=2 * n
        )
        for n, month in enumerate(months)
    ]
    archive = Archive(
        spark, write_archive(tmp_path, posts=posts, profiles=[profile(1)])
    )
    features_df = snapshots.month_end_features(
        Corpus.from_archive(archive), months, limit=2
    )
    assert collect_sorted_rows(features_df, "month_start", "favs") == list(
        zip(months, [0, *range(1, 139, 2)])
    )


def test_no_cutoff_is_applied_by_default(spark, tmp_path):
    archive = Archive(
        spark, write_archive(tmp_path, posts=[post(2**62, 1)], profiles=[profile(1)])
    )
    assert collect_sorted_rows(
        Corpus.from_archive(archive).retained_posts(), "post_id"
    ) == [(2**62,)]
