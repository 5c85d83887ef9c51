"""Test quality metrics against a pure-Python reference, and the rule order in the filter cascade.

The low-quality examples are synthetic.
"""

import random
from collections import Counter

import pytest

from quillprint.llm import queries
from quillprint.llm.quality import RULES, QualityRule, plan_cascade, screen
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_numbered_documents,
    prose,
    sample,
    with_conflicting_columns,
    words,
)


def reference_quality_metrics(text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    lines = [line for line in text.split("\n") if words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_report_matches_brute_force_and_manual_labels(spark, corpus):
    rows = collect_sorted_rows(queries.document_quality(spark, corpus))
    expected = [
        (doc["doc_id"], *reference_quality_metrics(doc["text"]))
        for doc in sample(corpus)
    ]
    assert [row[:7] for row in rows] == [
        (*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected
    ]
    labels = {label["doc_id"]: label["quality"] for label in sample(corpus, "labels")}
    for doc_id, *_, base_failed, is_kept in rows:
        assert is_kept == (not base_failed and bool(labels.get(doc_id, is_kept)))


def test_metrics_match_reference_on_random_and_very_long_texts(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aab😀#  \n\r\v\xa0", k=n % 60)) for n in range(600)]
    texts += ["a a a", "a a a a", prose(1, 200_000, "ab")]
    screened_df = screen(make_numbered_documents(*texts), [], queries.QUALITY_METRICS)
    expected = [
        (n, *reference_quality_metrics(text), True) for n, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(screened_df, "doc_id", *queries.QUALITY_METRICS, "kept")
        == expected
    )


def test_each_rule_rejects_its_low_quality_example(spark):
    clean_text = prose(0, 80)
    text_by_rule = {
        "too_short": prose(0, 49),
        "repetitive": f"{clean_text} {clean_text}",
        "symbols": clean_text.replace(" ", "# "),
        "exclamations": clean_text.replace(" ", "! "),
        "capitals": clean_text.upper(),
        "digits": prose(0, 80, "0123456789"),
        "word_length": f"{clean_text} {'x' * 2000}",
        "repeated_lines": clean_text + "\nmenu" * 5,
        None: clean_text,
    }
    actual = collect_sorted_rows(
        screen(make_numbered_documents(*text_by_rule.values())), "doc_id", "rejected_by"
    )
    assert (
        [rule for _, rule in actual]
        == list(text_by_rule)
        == [*(rule.name for rule in RULES), None]
    )


def test_rules_are_ordered_by_rejections_per_cost_on_remaining_rows(spark):
    docs = spark.range(1000).selectExpr("id AS doc_id", "string(id) AS text")
    slow_predicate = "length(sha2(repeat(text, 300000), 512)) > 0"
    rules = [
        QualityRule("slow", f"{slow_predicate} AND doc_id < 600"),
        QualityRule("redundant", "doc_id < 1"),
        QualityRule("quick", "doc_id < 500"),
    ]
    steps = {step.rule.name: step for step in plan_cascade(docs, rules)}
    assert list(steps) == ["quick", "slow", "redundant"]
    assert [step.rejection_rate for step in steps.values()] == pytest.approx(
        [0.5, 0.2, 0]
    )


def test_later_rules_do_not_run_on_rejected_documents(spark):
    docs = make_numbered_documents("", "ok")
    rules = [
        QualityRule("empty", "text = ''"),
        QualityRule("fragile", "1 / length(text) > 1"),
    ]
    assert collect_sorted_rows(
        screen(docs, rules, sample_size=0), "doc_id", "kept"
    ) == [(0, False), (1, True)]


def test_handles_null_empty_and_duplicate_rows(spark):
    rows = [
        (None, prose(0, 50)),
        (1, None),
        (2, ""),
        (3, prose(1, 60)),
        (3, prose(1, 60)),
    ]
    screened_df = screen(with_conflicting_columns(documents(rows)), report=["n_words"])
    assert collect_sorted_rows(screened_df, "doc_id", "n_words", "kept") == [
        (None, 50, True),
        (1, 0, False),
        (2, 0, False),
        (3, 60, True),
        (3, 60, True),
    ]
    assert set(collect_sorted_rows(screened_df, "document", "`a.b`")) == {
        ("own document", "own a.b")
    }
    assert screen(documents([])).isEmpty()
