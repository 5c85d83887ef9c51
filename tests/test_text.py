"""Tests for tokenization, sentence splitting, entity matching and language models."""

import random
import re
import sys
from types import SimpleNamespace

import pytest

from quillprint.functions.text import token_kind, tokenize
from quillprint.operators import annotators, search
from quillprint.operators.entities import Gazetteer
from quillprint.operators.language_models import spacy_model, suffix_model
from tests.builders import collect_sorted_rows, setting, table
from tests.metrics import max_shuffled_rows_by_keys

TOKENS_BY_KIND = {
    "alpha": ["schöne", "drei", "東京"],
    "question": ["?"],
    "exclamation": ["!"],
    "emoticon": [":-)", "::"],
    "punct": ["?!", ":", ";)", "…", "."],
    "number": ["3,5", "1/2", "-7", "٣"],
    "special": ["😀", "€", "Süd-West", "a\u2028"],
    "other": [":D", "@du", "+", "", "a\n", None],
}


def texts(*values):
    return table(enumerate(values), "post_id bigint, text string")


def test_classifies_tokens_by_kind(spark):
    tokens = table(
        [(kind, t) for kind, examples in TOKENS_BY_KIND.items() for t in examples],
        "kind string, t string",
    )
    assert collect_sorted_rows(tokens.filter(f"NOT kind <=> {token_kind('t')}")) == []


def test_tokenization(spark):
    text = "RT @du_1: http hat https://a.example/x?y. 3,5kg Süd-West...:-(( a\u00a0b!?"
    (tokens,) = texts(text).selectExpr(tokenize("text")).first()
    assert " ".join(tokens) == (
        "RT @du_1 : http hat https://a.example/x?y. 3,5 kg Süd-West ... :-(( a \u00a0 b ! ?"
    )


def test_long_hyphenated_words_and_numbers_are_single_tokens(spark):
    posts = texts("a-" * 200_000 + "a", "1," * 200_000 + "1")
    assert collect_sorted_rows(posts.selectExpr(f"size({tokenize('text')})")) == [
        (1,),
        (1,),
    ]


def test_sentence_splitting(spark):
    posts = texts("Ja?! Gut… so.\n:-)", "...", None, " \n", "! a")
    assert collect_sorted_rows(annotators.build_sentence_table(posts)) == [
        (0, 0, 0, 3),
        (0, 1, 3, 4),
        (0, 2, 7, 1),
        (1, 0, 0, 1),
        (4, 0, 0, 1),
        (4, 1, 1, 1),
    ]


@pytest.mark.parametrize("is_large", [False, True])
def test_merges_overlapping_but_not_adjacent_spans(spark, request, is_large):
    if is_large:
        request.getfixturevalue("nothing_is_small")
    phrases = [
        ["a", "b"],
        ["b", "c"],
        ["c", "d"],
        ["e"],
        ["x", "e", "y"],
        ["A"],
        ["a", None],
        [],
    ]
    gazetteer = Gazetteer(table(enumerate(phrases), "gazetteer"))
    posts = texts("a b c d e e", "x e y x e", "a", None)
    assert collect_sorted_rows(
        annotators.build_entity_span_table(posts, gazetteer)
    ) == [
        (0, 0, 3),
        (0, 4, 4),
        (0, 5, 5),
        (1, 0, 2),
        (1, 4, 4),
    ]


def test_large_gazetteer_join_does_not_shuffle_posts(spark):
    phrases = spark.range(100_000).selectExpr(
        "array('a' || id % 1000, 'b' || id) AS phrase"
    )
    gazetteer = Gazetteer(phrases.union(table([(["x"] * 60,)], "phrase array<string>")))
    posts = texts("a7 b99007 a7 b8", "x " * 61, None).repartition("post_id")
    spans = annotators.build_entity_span_table(posts, gazetteer)
    assert collect_sorted_rows(spans) == [(0, 0, 1), (1, 0, 60)]
    assert [
        n for keys, n in max_shuffled_rows_by_keys(spans).items() if "post_id" in keys
    ] == [3]


def test_search_with_many_terms_returns_substring_matches(spark):
    terms = [*(f"{n} " for n in range(400)), "", "😀", "ä😀\n", "\0", "1 ", None]
    contents = ["", "12 399 ä😀\n", "400 \0", "1 1 1 "]
    schema = "post_id bigint, user_id bigint, text string"
    posts = table([(n, 1, t) for n, t in enumerate([*contents, None])], schema)
    assert collect_sorted_rows(
        search.search_posts(posts, table(zip(terms), "search_terms"))
    ) == sorted(
        (term, n, 1, len(text))
        for n, text in enumerate(contents)
        for term in set(terms) - {None}
        if term in text
    )


@pytest.mark.parametrize("plan", ["broadcast", "shuffled"])
def test_search_with_many_terms_of_any_length_avoids_udfs_and_cross_joins(
    spark, request, capsys, plan
):
    if plan == "shuffled":
        request.getfixturevalue("nothing_is_small")
    # The random strings are synthetic test data.
    rng = random.Random(0)
    contents = ["".join(rng.choices("aA?.😀ä\r\n", k=n)) for n in [*range(40), 50_000]]
    terms = {
        text[n % 5 :][: n % 13] + suffix
        for n, text in enumerate(contents)
        for suffix in "a?😀"
    }
    terms |= {"", *contents[:20], contents[-1][-100:]}
    rows = [(n % 7 or None, 1, text) for n, text in enumerate(contents)] * 2
    posts = table(rows, "post_id bigint, user_id bigint, text string")
    matches = search.search_posts(posts, table(zip(terms), "search_terms"))
    assert len(terms) > search.INLINE_TERMS
    assert collect_sorted_rows(matches.fillna(0)) == sorted(
        (term, n or 0, 1, len(text))
        for n, _, text in rows
        for term in terms
        if term in text
    )
    matches.explain()
    assert not re.search("Python|Cartesian|NestedLoop", capsys.readouterr().out)


def test_empty_gazetteer_returns_no_spans(spark):
    assert annotators.build_entity_span_table(
        texts("a"), Gazetteer(table([], "gazetteer"))
    ).isEmpty()


def test_suffix_model(spark):
    posts = texts("Ärger FREUDIG Anna. Ende?! 3,5", None, "", "a\u00a0b")
    assert collect_sorted_rows(
        annotators.ModelAnnotator(suffix_model()).token_table(posts)
    ) == [
        (0, 0, "Ärger", 0, "alpha", "Ärger", "X", False),
        (0, 1, "FREUDIG", 0, "alpha", "freudig", "ADJ", True),
        (0, 2, "Anna.", 0, "other", "anna.", "X", True),
        (0, 3, "Ende?!", 1, "other", "ende?!", "X", False),
        (0, 4, "3,5", 2, "number", "3,5", "X", False),
        (3, 0, "a\u00a0b", 0, "special", "a\u00a0b", "X", False),
    ]


def test_model_is_loaded_once_per_task_and_called_in_batches(spark):
    def load_model():
        batch_sizes = []

        def annotate(batch):
            batch_sizes.append(len(batch))
            return [[(text, str(batch_sizes), "X", "O", True)] for text in batch]

        return annotate

    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        tokens = annotators.ModelAnnotator(load_model).token_table(
            texts(*"abcde").repartition(1)
        )
        assert {lemma for (lemma,) in collect_sorted_rows(tokens, "lemma")} == {
            "[3]",
            "[3, 2]",
        }


def test_spacy_tokens_are_converted(monkeypatch):
    # Stub the optional spaCy dependency, including its token attributes.
    token = SimpleNamespace(
        text="Tage", lemma_="Tag", pos_="NOUN", ent_iob_="O", is_sent_start=None
    )
    pipeline = SimpleNamespace(
        pipe=lambda batch: ([token] * len(text) for text in batch)
    )
    monkeypatch.setitem(
        sys.modules, "spacy", SimpleNamespace(load={"tiny": pipeline}.get)
    )
    assert list(spacy_model("tiny")()(["x", ""])) == [
        [("Tage", "Tag", "NOUN", "O", False)],
        [],
    ]
    monkeypatch.setitem(sys.modules, "spacy", None)
    with pytest.raises(ImportError, match="needs the spacy package"):
        spacy_model()()


def test_spacy_pipeline():
    pytest.importorskip("de_core_news_sm")
    (tokens,) = spacy_model()()(["Anna mag Berlin."])
    assert [token[0] for token in tokens] == ["Anna", "mag", "Berlin", "."]
