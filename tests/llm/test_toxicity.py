"""Test the toxicity classifier on held-out labels. All texts and toxic words are synthetic."""

import math
import random
import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quillprint.llm import queries, toxicity
from quillprint.llm.dictionaries import DictionaryPair
from quillprint.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    mask_toxicity,
    score_toxicity,
)
from tests.builders import collect_sorted_rows, table
from tests.llm.corpora import (
    documents,
    make_numbered_documents,
    prose,
    sample,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, toxic int"
TOXIC_WORDS = ["zurgwart", "vexsnout", "quyzzler", "wurtzox"]


def rude_prose(seed, length):
    rng = random.Random(seed)
    words = prose(seed, length).split()
    for _ in range(3 + length // 50):
        words.insert(rng.randrange(length), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def make_labelled_rows():
    rows = [(prose(seed, 20 + seed), 0) for seed in range(200)]
    return rows + [(rude_prose(seed, seed - 180), 1) for seed in range(200, 400, 3)]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, 1),
        ("", 0),
        ("zurgwart", None),
        *[("one text, many times", 0)] * 150,
    ]
    return fit_toxicity(table(make_labelled_rows() + edge_cases, LABELLED_SCHEMA))


def test_classifies_held_out_documents_without_label_leakage(spark, corpus, tmp_path):
    predictions = {
        row.doc_id: row for row in queries.document_toxicity(spark, corpus).collect()
    }
    assert sorted(predictions) == sorted(row["doc_id"] for row in sample(corpus))
    for doc_id, row in predictions.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labels = sample(corpus, "labels")
    held_out = [row for row in labels if predictions[row["doc_id"]].held_out]
    is_correct = [
        predictions[row["doc_id"]].predicted == row["toxic"] for row in held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.92

    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if row in held_out else row for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{corpus}/documents.parquet", tmp_path)
    rerun_rows = queries.document_toxicity(spark, str(tmp_path)).collect()
    assert {row.doc_id: row for row in rerun_rows} == predictions


def test_recall_exceeds_90_percent_with_larger_training_set(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    held_out_df = queries.document_toxicity(spark, corpus_dir).filter("held_out")
    labelled_df = held_out_df.join(
        spark.read.parquet(f"{corpus_dir}/labels.parquet"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01


def test_scores_match_logistic_model_over_window_gains(spark, model):
    texts = [
        make_text(seed, 80)
        for seed in range(1000, 1020)
        for make_text in (prose, rude_prose)
    ]
    pair = DictionaryPair(model.dictionaries.toxic, model.dictionaries.ordinary)
    for row in score_toxicity(make_numbered_documents(*texts), model).collect():
        gains = pair.gains(row.text)
        assert (row.n_windows, row.n_flagged) == (
            len(gains),
            sum(gains >= model.min_gain),
        )
        logit = math.sumprod(
            model.weights, [1, math.log1p(row.n_flagged), math.log1p(len(gains))]
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-logit)), abs=1e-6)
        assert row.predicted == row.doc_id % 2


def test_each_dictionary_is_trained_on_its_own_class():
    non_toxic_texts = [f"{prose(seed, 30)} yoursuperstar" for seed in range(60)]
    pair = DictionaryPair.train(
        [rude_prose(seed, 30) for seed in range(60, 120)], non_toxic_texts, 2**14
    )
    assert b"zurgwart" in pair.toxic and b"zurgwart" not in pair.ordinary
    assert pair.gains("What a ZURGWART!")[0] > 0 > pair.gains("hello yoursuperstar")[0]


def test_detects_toxic_word_at_any_offset_and_in_very_long_text(spark, model):
    texts = [f"{'x' * offset} zurgwart {'y' * 70}" for offset in range(100)]
    texts += [f"{prose(7, 300_000)} zurgwart", prose(7, 300_000)]
    *toxic_rows, clean_row = collect_sorted_rows(
        score_toxicity(make_numbered_documents(*texts), model), "doc_id", "n_flagged"
    )
    assert all(n_flagged > 0 for _, n_flagged in toxic_rows)
    assert toxic_rows[-1][1] > clean_row[1]


def test_scoring_handles_null_empty_and_duplicate_rows(spark, model):
    toxic_text = rude_prose(5000, 40)
    rows = [
        (None, None),
        (1, ""),
        (2, " ?! "),
        (3, toxic_text),
        (3, toxic_text),
        (4, "😀"),
    ]
    scored_df = score_toxicity(with_conflicting_columns(documents(rows)), model)
    assert [row.score for row in scored_df.collect()[:3]] == [0, 0, 0]
    assert collect_sorted_rows(scored_df, "doc_id", "predicted", "`a.b`") == [
        (doc_id, int(text == toxic_text), "own a.b") for doc_id, text in rows
    ]
    assert score_toxicity(documents([]), model).count() == 0


@pytest.mark.parametrize(
    "rows", [[], [("only rude", 1)], [("only kind", 0), ("unknown", None)]]
)
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, rows):
    degenerate_model = fit_toxicity(table(rows, LABELLED_SCHEMA))
    assert collect_sorted_rows(
        score_toxicity(make_numbered_documents("only rude"), degenerate_model),
        "score",
        "predicted",
    ) == [(0, 0)]


def test_fits_with_one_row_per_class(spark):
    minimal_model = fit_toxicity(table([("", 0), ("x", 1)], LABELLED_SCHEMA))
    assert (
        0
        <= score_toxicity(make_numbered_documents("x"), minimal_model).first().score
        <= 1
    )


def test_training_sample_is_bounded_and_fit_is_independent_of_row_order(
    spark, monkeypatch
):
    samples, original_train = [], toxicity._train
    monkeypatch.setattr(
        toxicity,
        "_train",
        lambda df, size: samples.append(df) or original_train(df, size),
    )
    rows = make_labelled_rows()
    baseline_model = fit_toxicity(table(rows, LABELLED_SCHEMA), sample_bytes=30_000)
    assert baseline_model == fit_toxicity(
        table(rows[::-1], LABELLED_SCHEMA).repartition(3), sample_bytes=30_000
    )
    sizes = samples[0].groupBy("toxic").sum("size").collect()
    assert len(sizes) == 2 and all(25_000 < size <= 30_000 for _, size in sizes)


def test_model_save_and_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    assert ToxicityModel.load(spark, str(tmp_path / "model")) == model


def test_masks_short_span_around_toxic_word_at_any_offset(spark, model):
    texts = [
        f"{'İ,  😀!' * repeats} ZurgWart\n\n{'yy; ' * 90}" for repeats in range(60)
    ]
    texts += [f"{'zz ' * 100_000}zurgwart", "zurgwart"]
    for row in mask_toxicity(make_numbered_documents(*texts), model, "#").collect():
        ((start, end),) = row.spans
        assert "zurgwart" in row.text[start:end].lower() and end - start < 160
        assert row.masked == f"{row.text[:start]}#{row.text[end:]}"


def test_masking_handles_null_empty_and_duplicate_rows(spark, model):
    rows = [
        (None, None),
        (1, ""),
        (2, " ?! "),
        (3, "(vexsnout)"),
        (3, "(vexsnout)"),
        (4, "😀 zz"),
    ]
    masked_df = mask_toxicity(with_conflicting_columns(documents(rows)), model)
    expected = ["", "", " ?! ", "([...])", "([...])", "😀 zz"]
    assert [
        text for _, text in collect_sorted_rows(masked_df, "doc_id", "masked")
    ] == expected
    assert mask_toxicity(documents([]), model).count() == 0
