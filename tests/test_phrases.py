"""Tests for maximal frequent phrase mining against brute-force counts. All texts are synthetic."""

import random
import subprocess
import sys
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from quillprint import InputError, cli
from quillprint.learning import phrases, windows
from quillprint.learning.phrases import mine_maximal_phrases
from quillprint.operators.entities import Gazetteer
from quillprint.sources.outputs import read_tables
from tests.builders import post, collect_sorted_rows, table, write_archive
from tests.metrics import max_shuffled_rows_by_column


def make_posts_df(texts):
    return table(enumerate(texts), "post_id bigint, text string")


def brute_force_phrases(texts, min_texts):
    n_texts, n_posts = Counter(), Counter()
    for tokens, copies in Counter(
        tuple((text or "").split()) for text in texts
    ).items():
        ngrams = {
            tokens[start:end] for end in range(len(tokens) + 1) for start in range(end)
        }
        n_texts.update(ngrams)
        n_posts.update(dict.fromkeys(ngrams, copies))
    frequent = {phrase for phrase, count in n_texts.items() if count >= min_texts}
    maximal = frequent - {
        subphrase for phrase in frequent for subphrase in (phrase[1:], phrase[:-1])
    }
    return sorted((" ".join(p), len(p), n_texts[p], n_posts[p]) for p in maximal)


def make_overlapping_texts(seed):
    """Generate overlapping slices, repeated bigrams, duplicates and blanks from a few words."""
    rng = random.Random(seed)
    words = ["a", "b", "A", "ü", "w" * 40]
    passage = rng.choices(words, k=40)
    slices = [passage[rng.randrange(15) : rng.randrange(20, 41)] for _ in range(12)]
    repeats = [["ha", "ho"] * rng.randrange(8) for _ in range(8)]
    texts = [
        " ".join(rng.choices(words, k=2) + suffix)
        for suffix in slices + repeats + [[]] * 20
    ]
    return [*texts, *texts[:5], *["oft kopiert"] * 30, None, "", " \n"]


@pytest.mark.parametrize(("min_texts", "is_large"), [(2, False), (4, True)])
def test_phrases_match_brute_force(request, spark, min_texts, is_large):
    if is_large:
        request.getfixturevalue("nothing_is_small")
    texts = make_overlapping_texts(min_texts)
    assert collect_sorted_rows(
        mine_maximal_phrases(make_posts_df(texts), min_texts)
    ) == brute_force_phrases(texts, min_texts)


def test_long_phrase_is_extended_from_one_start_position_in_few_levels(
    spark, monkeypatch
):
    levels, original_count = [], phrases._count
    monkeypatch.setattr(
        phrases, "_count", lambda *args: levels.append(args[0]) or original_count(*args)
    )
    passage = " ".join(f"w{n}" for n in range(100))
    phrases_df = mine_maximal_phrases(
        make_posts_df([f"vor{n} {passage} nach{n}" for n in range(5)])
    )
    assert collect_sorted_rows(phrases_df) == [(passage, 100, 5, 5)]
    assert len(levels) == 8 and collect_sorted_rows(levels[1], "starts") == [([2],)] * 5


@pytest.mark.parametrize(
    "texts", [[], [None, "", "la la la la la la", *["nur Kopien"] * 9]]
)
def test_returns_no_rows_when_no_phrase_is_frequent(spark, texts):
    assert mine_maximal_phrases(make_posts_df(texts)).count() == 0


def test_rejects_min_texts_of_one(spark):
    with pytest.raises(InputError):
        mine_maximal_phrases(make_posts_df(["a"]), min_texts=1)


def test_cli_writes_phrase_tables(spark, tmp_path):
    texts = {
        1: "Jetzt hier gewinnen A",
        2: "B Jetzt hier gewinnen C",
        3: "nicht hier",
        4: None,
    }
    archive = write_archive(
        tmp_path, posts=[post(n, n, text) for n, text in texts.items()]
    )
    assert cli.main(["phrases", archive, f"{tmp_path}/out", "--min-texts", "2"]) == 0
    outputs = read_tables(spark, f"{tmp_path}/out")
    assert collect_sorted_rows(outputs["phrases"]) == [("Jetzt hier gewinnen", 3, 2, 2)]
    assert collect_sorted_rows(outputs["gazetteer"], "phrase") == [
        (["Jetzt", "hier", "gewinnen"],)
    ]
    expected_rows = [(1, 4, 3, 0.75), (2, 5, 3, 0.6), (3, 2, 0, 0), (4, 0, 0, 0)]
    assert collect_sorted_rows(outputs["shares"]) == expected_rows


def test_large_gazetteer_shuffles_little_more_than_matching_rows(
    spark, nothing_is_small
):
    gazetteer_df = table([(n, [*["der"] * n, "Tee"]) for n in range(2, 8)], "gazetteer")
    texts = [f"der w{n} " * 10 + "der der der Tee" * (n < 5) for n in range(200)] + [
        None
    ]
    rows = [(n or None, n % 2, text) for n, text in enumerate(texts)]
    posts_df = table(rows, "post_id bigint, user_id bigint, text string")
    coverage_df = phrases.compute_phrase_coverage(posts_df, Gazetteer(gazetteer_df))
    shuffle_counts = max_shuffled_rows_by_column(coverage_df)
    assert "tokens" not in shuffle_counts and max(shuffle_counts.values()) <= len(texts)
    assert collect_sorted_rows(coverage_df, "user_id", "n_tokens", "n_in_phrases") == [
        (0, 2012, 12),
        (1, 2008, 8),
    ]


def test_no_level_shuffles_a_row_per_phrase(spark, monkeypatch):
    shuffle_counts, original_store = Counter(), phrases.store

    def store_spy(df, *args):
        nonlocal shuffle_counts
        shuffle_counts |= max_shuffled_rows_by_column(df)
        return original_store(df, *args)

    monkeypatch.setattr(phrases, "store", store_spy)
    texts = [" ".join(f"der w{n}x{k}" for k in range(50)) for n in range(100)]
    assert collect_sorted_rows(mine_maximal_phrases(make_posts_df(texts))) == [
        ("der", 1, 100, 100)
    ]
    assert max(shuffle_counts.values()) < 1000


def test_counts_are_exact_with_hot_phrases_small_runs_and_saturated_filters(
    spark, monkeypatch
):
    monkeypatch.setattr(phrases, "BUCKET_TOKENS", 100)
    monkeypatch.setattr(phrases, "FILTER_WORDS", 1)
    monkeypatch.setattr(windows, "_RUN_BYTES", 2000)
    texts = make_overlapping_texts(3)
    assert collect_sorted_rows(
        mine_maximal_phrases(make_posts_df(texts), 3)
    ) == brute_force_phrases(texts, 3)


def test_hot_phrase_extensions_are_distributed_across_buckets():
    texts = [f"jetzt hier gewinnen w{n}" for n in range(400)]
    batch = pa.record_batch({"text": texts, "copies": [1] * 400, "starts": [[1]] * 400})
    bigrams = pa.Table.from_batches(windows.pack([batch], range(2, 3), [], 8))
    hot_digests = windows.tally(bigrams, 5)["digest"].to_pylist()
    (colocated,), (distributed,) = (
        windows.pack([batch], range(3, 5), d, 8) for d in ([], hot_digests)
    )
    assert (len(colocated), len(distributed)) == (1, 8)


def test_worker_functions_unpickle_without_quillprint_installed():
    script = "import pickle, sys; sys.modules['quillprint'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps([windows.sift, windows.pack, windows.tally])
    subprocess.run([sys.executable, "-c", script], input=pickled, check=True)
