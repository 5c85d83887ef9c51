"""Tests for the analytical reports on a small archive with hand-computed results.

Authors differ only in likes and reposts per post. The centroids are (10, 0) for INTJ and (40, 2)
for ENFP. Author 13 has twelve posts; the two oldest raise the mean to 45 likes.
"""

from math import sqrt

import pytest

from tests.builders import model_tsv, post, profile, write_archive

# User ID -> (roster, label, likes, reposts, text). Each of these authors has one post.
AUTHORS = {
    1: ("corpus", "INTJ", 0, 0, "aaa"),
    2: ("corpus", "INTJ", 20, 0, "aaa"),
    3: ("corpus", "ENFP", 30, 2, "bbb"),
    4: ("corpus", "ENFP", 50, 2, "aaa"),
    11: ("gold", "INTJ", 12, 0, "aaa"),
    12: ("gold", "ENFP", 20, 2, "bbb"),
}
LIKES_STDDEV = sqrt(325)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    posts = [
        post(user, user, text, favorite_count=likes, retweet_count=reposts)
        for user, (_, _, likes, reposts, text) in AUTHORS.items()
    ]
    posts += [
        post(
            100 + n,
            13,
            f"zz{letter}",
            favorite_count=170 if n < 2 else 20,
            retweet_count=2,
        )
        for n, letter in enumerate("abcdefghijkl")
    ]
    roster = [(user, label, name) for user, (name, label, *_) in AUTHORS.items()]
    roster += [(13, "ENFP", "gold"), (13, None, "inference"), (14, "INTJ", "gold")]
    roster += [(15, "INTJ", "corpus"), (15, "infp", "corpus"), (15, None, "gold")]
    tokens = [("aaa", "aaa", "NOUN"), ("aaa", "a", "ADJ"), ("bbb", "bbb", "ADJ")]
    model = model_tsv([("INTJ", {"favs": 20}), ("ENFP", {"favs": 70})])
    return write_archive(
        tmp_path_factory.mktemp("by-hand"),
        posts=[*posts, post(200, 99, "bbb bbb", in_reply_to_status_id=11)],
        profiles=[profile(user, protected=user == 14) for user in (*AUTHORS, 13, 14)],
        roster=roster,
        lexicon=[("aaa", "aaa", "NOUN")],
        tagged_posts=[
            {"text_id": 1, "tokens": [(*token, "O", False) for token in tokens]}
        ],
        model_files=[("model.tsv", model)],
    )


def near(*rows):
    return [pytest.approx(row) for row in rows]


def only(rows, column_index, *values):
    return [row for row in rows if row[column_index] in values]


def test_confusion_matrix(rows):
    assert rows == [
        ("ENFP", "ENFP", 1, 0.5, 5),
        ("ENFP", "INTJ", 1, 0.5, 12),
        ("INTJ", "INTJ", 1, 1, 2),
    ]


def test_label_metrics(rows):
    assert rows == [("ENFP", 2, 1, 1, 1, 0.5, 2 / 3), ("INTJ", 1, 2, 1, 0.5, 1, 2 / 3)]


def test_axis_accuracy(rows):
    assert only(rows, 0, "EI", "NS") == [("EI", 3, 2, 2 / 3, 2 / 3), ("NS", 3, 3, 1, 1)]


def test_accuracy_by_activity(rows):
    assert rows == [(1, 2, 1, 0.5, 7), (5, 1, 1, 1, 5)]


def test_class_distances(rows):
    assert len(rows) == 14
    assert only(rows, 0, 12) == [(12, "ENFP", 20, 2, 8), (12, "INTJ", 12, 1, 0)]


def test_distance_shares(rows):
    expected_rows = near(("favs", 17 / 3, 10, 17 / 19), ("rts", 2 / 3, 2, 2 / 19))
    assert len(rows) == 22 and [row for row in rows if row.max_gap] == expected_rows


def test_feature_separation(rows):
    assert only(rows, 0, "favs", "rts", "word_length") == near(
        ("favs", 25, 0, 50, LIKES_STDDEV, 225 / 325),
        ("rts", 1, 0, 2, 1, 1),
        ("word_length", 3, 3, 3, 0, None),
    )


def test_typical_authors(rows):
    categories = ("outlier", "typical")
    assert only(rows, 0, "ENFP") == [
        ("ENFP", c, n, 2 + n, 10) for c in categories for n in (1, 2)
    ]


def test_model_drift(rows):
    assert only(rows, 1, "favs") == [
        ("ENFP", "favs", 70, 40, -30),
        ("INTJ", "favs", 20, 10, -10),
    ]


def test_leave_one_out(rows):
    assert rows == [
        (user, AUTHORS[user][1], AUTHORS[user][1], 20) for user in (1, 2, 3, 4)
    ]


def test_feature_ablation(rows):
    assert only(rows, 0, "engagement", "favs", "none", "rts") == near(
        ("engagement", 3, 2, 2 / 3, 0),
        ("favs", 3, 3, 1, 0),
        ("none", 3, 2, 2 / 3, 19 / 3),
        ("rts", 3, 2, 2 / 3, 17 / 3),
    )


def test_timeline_limit_sweep(rows):
    higher_limit_rows = (
        (limit, 4, 3, 2, 2 / 3, 19 / 3) for limit in (30, 60, 120, 240)
    )
    assert rows == near((10, 4, 3, 1, 1 / 3, 26 / 3), *higher_limit_rows)


def test_prediction_stability(rows):
    assert rows == [(13, 12, "ENFP", "INTJ", 50)]


def test_scaled_predictions(rows):
    assert rows == near(
        (11, "INTJ", "INTJ", 2 / LIKES_STDDEV),
        (12, "ENFP", "ENFP", 20 / LIKES_STDDEV),
        (13, "ENFP", "ENFP", 5 / LIKES_STDDEV),
    )


def test_extra_feature_predictions(rows):
    assert rows == [
        (11, "INTJ", "INTJ", 3),
        (12, "INTJ", "ENFP", 12),
        (13, "ENFP", "ENFP", 5),
    ]


def test_distinctive_lemmas(rows):
    assert rows == [
        ("ENFP", 1, "bbb", 1, 0.5, 0),
        ("ENFP", 2, "aaa", 1, 0.5, 1),
        ("INTJ", 1, "aaa", 2, 1, 0.5),
    ]


def test_lexicon_gaps(rows):
    assert rows == [
        ("bbb", 4, 3, 3),
        *((f"zz{letter}", 1, 1, 1) for letter in "abcdefghijkl"),
    ]


def test_lexicon_accuracy(rows):
    assert rows == [("ADJ", 2, 1, 0, 1), ("NOUN", 1, 1, 1, 1)]


def test_roster_issues(rows):
    assert rows == [
        ("corpus", 15, 2, True, True, False, True, False),
        ("gold", 15, 1, False, False, True, False, True),
    ]


def test_roster_coverage(rows):
    assert only(rows, 0, "gold") == [
        ("gold", "(none)", 1, 1, 0, 0, 0, 0),
        ("gold", "ENFP", 2, 0, 0, 0, 2, 1),
        ("gold", "INTJ", 2, 0, 1, 0, 1, 0.5),
    ]


def test_dropped_authors(rows):
    assert rows == [(14, "protected"), (15, "unavailable")]


def test_reply_threads(rows):
    assert [row for row in rows if row.thread_size > 1] == [
        (11, 11, 0, 2),
        (200, 11, 1, 2),
    ]
