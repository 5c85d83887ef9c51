"""Tests for text count, stored model, refresh and streaming reports with hand-computed results.

The stored model's centroids are 0 for every feature except likes (10 and 100). Authors 2 and 3
have posts without text, so their distance is the difference in likes, plus 1 for their follow
ratio, plus their reply ratio.
"""

from datetime import date

import pytest

from tests.builders import timestamp_at, line, model_tsv, post, profile, write_archive

TEXT = "Anna mag 2 gute Tage! Tag ? :) é😀"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    posts = [
        post(1, 1, TEXT),
        *[post(2, 2, "", favorite_count=30)] * 2,
        post(3, 2, "", favorite_count=10, in_reply_to_status_id=1),
        post(4, 3, "", favorite_count=80, created_at=timestamp_at(24)),
        post(5, 3, "Tag", repost=True),
    ]
    lookups = [
        profile(1, protected=True),
        profile(2),
        profile(2),
        profile(3, protected=True),
    ]
    tokens = [("Gute", "gut", "ADJ", "O", False), ("?!", None, None, "O", False)]
    tokens += [("Neu", None, "X", "B", True), ("Ulm", "gut", "X", "I", False)]
    return write_archive(
        tmp_path_factory.mktemp("more-by-hand"),
        posts=posts,
        profiles=[*lookups, profile(3, fetched=1, description="neu")],
        roster=[
            (n, "INTJ", name)
            for n in (1, 2, 3)
            for name in ("corpus", "gold", "inference")
        ],
        post_lines=[line(1, {"id": 6, "user": {"id": 2}, "favorite_count": 230})],
        profile_lines=[line(1, {"id": 3, "protected": True}, fetched=2)],
        lexicon=[("gute", "gut", "ADJ"), ("Tage", "Tag", "NOUN")],
        gazetteer=[(1, ["Anna"])],
        tagged_posts=[
            (1, 7, "train", "Gute?! Neu Ulm", tokens),
            (2, 7, "test", "ab", None),
        ],
        model_files=[
            ("model.tsv", model_tsv([("INTJ", {"favs": 10}), ("ENFP", {"favs": 100})])),
            ("single.tsv", model_tsv([("INTJ", {})])),
            ("empty.tsv", model_tsv([])),
        ],
        documents=[(1, TEXT)],
        embeddings=[
            (n, [x] + [0.0] * 63, n // 2) for n, x in enumerate([0.0, 8.0, 9.0, 11.0])
        ],
    )


def test_post_text_counts(rows):
    assert rows[:2] == [(1, 1, 33, 11, 3, 1, 19, 1, 1, 1, 1, 1, 1), (2, 2, *[0] * 11)]


def test_document_features(rows):
    assert rows == [(1, 11, 19, 11 / 3, 6, 33, 0, 1, 1, 1, 0, 1, 1)]


def test_features_from_annotations(rows):
    assert rows == [(7, 2, 2, 5, 1, 1, 8, 0.5, 0, 0, 0, 0.5, 0, 0)]


def test_approx_frequent_lemmas(rows):
    assert rows == [
        ("Anna", 1, 6),
        ("Tag", 2, 6),
        ("gut", 1, 6),
        ("mag", 1, 6),
        ("é", 1, 6),
    ]


def test_classify_embeddings(rows):
    assert rows == [(0, 0, 0, 4), (1, 1, 0, 2), (2, 1, 1, 1), (3, 1, 1, 1)]


def test_evaluate_stored_models(rows):
    assert rows == [
        ("model.tsv", 2, 2, 1, 0.5, 16.25),
        ("single.tsv", 1, 2, 2, 1, 51.25),
    ]


def test_refresh_predictions(rows):
    assert rows == [(2, "INTJ", "ENFP", 11.33333, True), (3, "ENFP", None, None, True)]


def test_stream_live_predictions(rows):
    assert rows == [(2, 2, "INTJ", 11.5), (3, 1, "ENFP", 21)]


def test_stream_profiles(rows):
    assert rows == [
        (1, "", 1, False, False, True, False, 1, True),
        (2, "", 1, False, False, False, False, 1, False),
        (3, "neu", 1, False, False, False, False, 2, True),
    ]


def test_stream_type_activity(rows):
    assert rows == [
        (date(2020, 1, 1), "INTJ", 3, 1, 1, 2),
        (date(2020, 1, 2), "INTJ", 1, 0, 0, 1),
    ]
