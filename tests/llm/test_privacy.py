"""Test PII sanitisation against a pure-Python reference. All personal data here is synthetic."""

import math
import random
import re
from collections import Counter

import pytest
import regex

from quillprint.llm import privacy, queries
from quillprint.llm.privacy import (
    IDENTIFIER_KINDS,
    RedactionPolicy,
    disclosures,
    sanitize,
)
from quillprint.session import store
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_numbered_documents,
    sample,
    sha256,
    with_conflicting_columns,
)
from tests.metrics import max_shuffled_rows_by_column

# A term cannot disclose more than 100% of an entity's information, so only identifiers are redacted.
IDENTIFIERS_ONLY = RedactionPolicy(max_share=2.0)


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    doubled = (
        digit * (1 + index % 2) for index, digit in enumerate(reversed(digits(value)))
    )
    return (
        13 <= len(digits(value)) <= 19
        and sum(sum(divmod(n, 10)) for n in doubled) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def identifiers(text):
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def find_disclosing_spans(texts, policy=RedactionPolicy()):
    """For each text, yield the spans of the terms that disclose one of its entities."""
    terms, pairs, entity_counts = [], [], Counter()
    for text in texts:
        masked, mentions = text, []
        for start, end, kind in identifiers(text):
            masked = masked[:start] + " " * (end - start) + masked[end:]
            value = text[start:end].lower()
            mentions.append(
                (start, end, kind, str(digits(value)) if kind[0] in "cp" else value)
            )
        entity_counts.update({mention[2:] for mention in mentions})
        matches = regex.finditer(r"[\p{L}\p{M}\p{N}]+", masked)
        terms.append([(*match.span(), "term", match[0].lower()) for match in matches])
        pairs.append(
            {(mention[2:], term[3]) for mention in mentions for term in terms[-1]}
        )
    pair_counts = Counter(pair for doc_pairs in pairs for pair in doc_pairs)
    doc_frequency = Counter(
        term for doc_terms in terms for term in {span[3] for span in doc_terms}
    )

    def discloses(entity, term):
        bits = math.log2(len(texts) / entity_counts[entity])
        return (
            bits + math.log2(pair_counts[entity, term] / doc_frequency[term])
            >= policy.max_share * bits
        )

    for doc_terms, doc_pairs in zip(terms, pairs):
        disclosing_terms = {
            term for entity, term in doc_pairs if discloses(entity, term)
        }
        yield [span[:3] for span in doc_terms if span[3] in disclosing_terms]


def listed(spans):
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def test_report_matches_brute_force(spark, corpus):
    docs, expected = sample(corpus), []
    for doc, term_spans in zip(
        docs, find_disclosing_spans([doc["text"] for doc in docs])
    ):
        pii_spans = identifiers(doc["text"])
        counts = [
            sum(span[2] == kind for span in pii_spans) for kind in IDENTIFIER_KINDS
        ]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                sha256(listed(pii_spans)),
                listed(pii_spans + term_spans),
            )
        )
    assert any("term" in row[-1] for row in expected)
    assert (
        collect_sorted_rows(
            queries.personal_data(spark, corpus).drop("sanitized_sha256")
        )
        == expected
    )


def test_identifiers_in_random_text_match_reference_patterns(spark):
    fragments = [
        *"@@..+- (_aé😀\n",
        "1",
        "25",
        "256",
        "0001",
        "b.c",
        "4111111111111111",
        "1.2.3",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1500)] + [
        "a@b.c_d@e.f"
    ]
    actual = collect_sorted_rows(
        sanitize(make_numbered_documents(*texts), IDENTIFIERS_ONLY), "doc_id", "spans"
    )
    expected = [sorted(identifiers(text)) for text in texts]
    assert {span[2] for spans in expected for span in spans} == set(IDENTIFIER_KINDS)
    assert [[span[:3] for span in spans] for _, spans in actual] == expected


def test_disclosing_terms_are_generalised_or_removed(spark, either_plan):
    docs = make_numbered_documents(
        "Write to Marwick of Zyxton, flat 9b, at m@example.com. Marwick will write.",
        "M@EXAMPLE.COM is at the market",
        "write to the market of many, which is at a flat",
        "we will write",
    )
    assert collect_sorted_rows(sanitize(docs), "doc_id", "sanitized") == [
        (0, "Write to ma* of [REMOVED], flat [REMOVED], at [EMAIL]. ma* will write."),
        (1, "[EMAIL] is at the market"),
        (2, "write to the market of many, which is at a flat"),
        (3, "we will write"),
    ]


def test_disclosing_term_is_redacted_regardless_of_distance_from_entity(
    spark, either_plan
):
    body = "and so on " * 50
    docs = make_numbered_documents(
        f"Marwick {body}m@example.com", f"market {body}", body, body
    )
    assert collect_sorted_rows(sanitize(docs), "doc_id", "sanitized")[0] == (
        0,
        f"ma* {body}[EMAIL]",
    )


def test_disclosing_term_is_redacted_in_every_document_with_its_entity(spark):
    body = "and so on " * 50
    texts = [
        *["Ada a@example.com"] * 9,
        f"Ada {body}a@example.com",
        "Ada",
        *[body] * 200,
    ]
    actual = [
        text
        for _, text in collect_sorted_rows(
            sanitize(make_numbered_documents(*texts)), "doc_id", "sanitized"
        )
    ]
    assert actual == [
        *["[REMOVED] [EMAIL]"] * 9,
        f"[REMOVED] {body}[EMAIL]",
        *texts[10:],
    ]


@pytest.mark.parametrize("directory_entities", [privacy.DIRECTORY_ENTITIES, 2])
def test_recurring_entities_and_duplicate_texts_match_brute_force(
    spark, either_plan, monkeypatch, directory_entities
):
    monkeypatch.setattr(privacy, "DIRECTORY_ENTITIES", directory_entities)
    rng = random.Random(0)
    texts = []
    policy = RedactionPolicy(max_share=0.7)
    for _ in range(200):
        words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(60)]
        for n in rng.sample(range(25), rng.choice([0, 0, 1, 2])):
            words += rng.sample([f"name{n}", f"p{n}@example.com", f"10.0.0.{n}"], 2)
        words += ["desk@example.com", "helpdesk"] * (rng.random() < 0.3)
        rng.shuffle(words)
        texts += [", ".join(words)] * rng.choice([1, 1, 3])
    actual = collect_sorted_rows(
        sanitize(make_numbered_documents(*texts), policy), "doc_id", "spans"
    )
    term_spans = [
        [span[:3] for span in spans if span[2] == "term"] for _, spans in actual
    ]
    assert any(term_spans) and term_spans == list(find_disclosing_spans(texts, policy))


def test_pair_count_is_linear_in_directory_length(spark, monkeypatch):
    stored = {}
    monkeypatch.setattr(
        privacy, "store", lambda df, name: stored.setdefault(name, store(df, name))
    )
    people = [f"name{n} p{n}@example.com" for n in range(3000)]
    rows = sanitize(
        make_numbered_documents(", ".join(people), "; ".join(people[5:]), *people)
    ).collect()
    assert not any("name" in row.sanitized for row in rows)
    assert stored["pairs"].count() < 10 * len(people)


def test_documents_without_identifiers_are_never_shuffled(spark, nothing_is_small):
    docs = make_numbered_documents(
        "Marwick m@example.com", *(f"plain text {n}" for n in range(200))
    )
    assert max_shuffled_rows_by_column(sanitize(docs))["text"] == 1


def test_co_occurring_entities_get_separate_disclosure_rows(spark):
    docs = make_numbered_documents(*["ada a@example.com 10.0.0.1"] * 2, "other", "more")
    rows = collect_sorted_rows(
        disclosures(docs), "entity", "form", "n_entity", "n_form", "n_both"
    )
    assert len({row[0] for row in rows}) == 2
    assert [row[1:] for row in rows] == [("ada", 2, 2, 2)] * 2


def test_support_counts_distinct_texts_and_threshold_is_inclusive(spark):
    texts = [
        "ada lone 10.0.0.1",
        "ada lone 10.0.0.1",
        "10.0.0.1 ada",
        "other",
        "more",
        "rest",
    ]
    disclosures_df = disclosures(
        make_numbered_documents(*texts), RedactionPolicy(max_share=1.0, min_support=2)
    )
    columns = ("form", "n_entity", "n_form", "n_both", "entity_bits", "disclosed_bits")
    assert collect_sorted_rows(disclosures_df, *columns) == [("ada", 3, 3, 3, 1.0, 1.0)]


def test_handles_null_empty_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "😀 +4222222222222 x"),
        (3, "a@b.c"),
        (3, "a@b.c"),
        (3, "x"),
    ]
    assert collect_sorted_rows(
        sanitize(with_conflicting_columns(documents(rows))), "doc_id", "sanitized"
    ) == [
        (None, "😀 [PHONE] x"),
        (1, ""),
        (2, ""),
        (3, "[EMAIL]"),
        (3, "[EMAIL]"),
        (3, "x"),
    ]
    assert sanitize(documents([])).isEmpty()


def test_redacts_only_matched_spans_and_preserves_other_columns(spark):
    docs = documents([(1, "\ufeff😀 a@b.c\ufeff\0 1.2.3.4\ufffe", "en", "web")])
    sanitized_df = sanitize(
        docs.selectExpr("*", "1 AS own", "2 AS `a.b`", "3 AS SPANS"), IDENTIFIERS_ONLY
    )
    assert sanitized_df.columns == [
        "doc_id",
        "lang",
        "source",
        "own",
        "a.b",
        "spans",
        "sanitized",
    ]
    expected_text = "\ufeff😀 [EMAIL]\ufeff\0 [IP]\ufffe"
    assert collect_sorted_rows(sanitized_df.drop("spans")) == [
        (1, "en", "web", 1, 2, expected_text)
    ]


def test_handles_very_long_tokens_and_many_identifiers(spark):
    texts = [
        "a" * 500_000 + "@",
        "1" * 500_000,
        "x@y" + ".z" * 100_000,
        "é 1.1.1.1 " * 30_000,
    ]
    actual = collect_sorted_rows(
        sanitize(make_numbered_documents(*texts), IDENTIFIERS_ONLY),
        "doc_id",
        "sanitized",
    )
    assert [text for _, text in actual] == [*texts[:2], "[EMAIL]", "é [IP] " * 30_000]
