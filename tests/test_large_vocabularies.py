"""Tests for scoring with a word model that is too large to broadcast, on synthetic texts."""

import pytest

from quillprint.learning import words
from quillprint.operators import skew
from quillprint.session import materialize, store
from tests.builders import collect_sorted_rows, setting, table
from tests.metrics import get_shuffle_partition_counts, max_shuffled_rows_by_column

NUM_AUTHORS = 60
SHARED_TEXT = " ".join(f"oft{n}" for n in range(10))
# Size in bytes that fits the weights of the shared terms, but not all author-specific terms.
PARTIAL_MODEL_SIZE = 20_000


@pytest.fixture(autouse=True)
def only_measured_broadcasts(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def build_term_counts(template):
    texts = [
        (n, "INTP" if n % 3 else "ESFJ", template.format(n=n))
        for n in range(NUM_AUTHORS)
    ]
    return materialize(
        words.term_counts(table(texts, "user_id bigint, mbti string, text string"))
    )


@pytest.fixture(scope="module")
def counts(spark):
    return build_term_counts(SHARED_TEXT + " selten{n}" * 30)


@pytest.mark.parametrize(
    ("fit", "predict"),
    [(words.fit_types, words.predict_types), (words.fit_axes, words.predict_axes)],
)
def test_frequent_term_weights_are_not_shuffled(counts, monkeypatch, fit, predict):
    model = store(fit(counts), "model")
    test_df = build_term_counts(SHARED_TEXT + " selten{n}" * 30 + " unbekannt")
    expected = collect_sorted_rows(predict(test_df, model))
    monkeypatch.setattr(skew, "BROADCAST_BYTES", PARTIAL_MODEL_SIZE)
    predictions_df = predict(test_df, model)
    assert collect_sorted_rows(predictions_df) == expected
    assert max_shuffled_rows_by_column(predictions_df)["weights"] == NUM_AUTHORS


def test_rare_term_join_is_split_across_partitions(counts, monkeypatch):
    model = store(words.fit_types(counts), "model")
    monkeypatch.setattr(skew, "BROADCAST_BYTES", PARTIAL_MODEL_SIZE)
    monkeypatch.setattr(skew, "JOINED_BYTES", PARTIAL_MODEL_SIZE // 10)
    predictions_df = words.predict_types(counts, model)
    assert max(get_shuffle_partition_counts(predictions_df, "weights")) >= 10
    assert predictions_df.filter("prediction = gold").count() == NUM_AUTHORS


@pytest.mark.parametrize("broadcast_bytes", [-1, 100, 200, 1000])
@pytest.mark.parametrize("terms", [[*"aaaaaaaabbbcxxx", None], ["x"], []])
def test_look_up_wide_rows_matches_inner_join(
    spark, monkeypatch, broadcast_bytes, terms
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    terms_df = table(
        [(n % 3 or None, term) for n, term in enumerate(terms)], "id int, term string"
    )
    lookup_df = table(
        list(zip([*"abcd", None], [1, None, 3, 4, 5])), "term string, value int"
    )
    joined_df = skew.look_up_wide_rows(terms_df, lookup_df, "term", "id")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        terms_df.join(lookup_df, "term")
    )
