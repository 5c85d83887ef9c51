"""Tests for mining compounds, entities and POS tags from synthetic, unannotated posts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from quillprint import cli
from quillprint.functions.text import TOKEN_PATTERN
from quillprint.learning import word_classes
from quillprint.sources.outputs import read_tables
from tests.builders import (
    post,
    profile,
    roster_json,
    collect_sorted_rows,
    table,
    write_archive,
)
from tests.expected import expected
from tests.test_learning import read_annotated_posts, f1

COUNTS_SCHEMA = "token string, occurrences bigint"
POSTS_SCHEMA = "post_id bigint, text string"
NOUNS = [("Haus", "Haus", "NOUN"), ("Tag", "Tag", "NOUN"), ("Tage", "Tag", "NOUN")]


def corpus(folder):
    posts = expected(folder, "flatten_posts").select(["text", "is_repost"]).to_pylist()
    return [
        regex.findall(TOKEN_PATTERN, p["text"] or "")
        for p in posts
        if not p["is_repost"]
    ]


def read_lexicon(folder):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/lexicon.parquet").to_pylist()
    ]


def read_gold_posts(folder):
    return read_annotated_posts(folder, "train") + read_annotated_posts(folder, "test")


def fold_case(word):
    return regex.sub("[A-ZÄÖÜ]", lambda match: match[0].lower(), word)


def brute_force_splits(counts, lexicon):
    entries = {form: rest for form, *rest in lexicon}
    forms_by_lowercase = defaultdict(list)
    for form in entries:
        forms_by_lowercase[fold_case(form)].append(form)

    def enumerate_splits(suffix):
        heads = (
            form
            for n in range(3, len(suffix) + 1)
            for form in forms_by_lowercase.get(suffix[:n], ())
        )
        candidates = [
            [head, *tail]
            for head in heads
            for tail in enumerate_splits(suffix[len(head) :])
        ]
        return candidates if suffix else [[]]

    def rank_split(parts):
        return (
            len(parts),
            -math.prod(1 + counts.get(form, 0) for form in parts),
            " ".join(parts),
        )

    for token in sorted(
        t for t in counts if regex.fullmatch(r"\p{L}+", t) and t not in entries
    ):
        parts = min(enumerate_splits(fold_case(token)), key=rank_split, default=None)
        if parts is None:
            yield token, counts[token], None, 0, token, "X"
            continue
        lemma, pos = entries[parts[-1]]
        lemma = parts[-1] if lemma is None else lemma
        if len(parts) > 1:
            lemma = token[: -len(parts[-1])] + fold_case(lemma)
        yield token, counts[token], " ".join(parts), len(parts), lemma, pos or "X"


def span_f1(phrases, posts):
    predicted = set()
    gold = set()
    phrase_lengths = {len(phrase) for phrase in phrases}
    for post_index, tokens in enumerate(p["tokens"] for p in posts):
        forms, spans = tuple(token["form"] for token in tokens), []
        for start, end in (
            (n, n + length) for n in range(len(forms)) for length in phrase_lengths
        ):
            if end <= len(forms) and forms[start:end] in phrases:
                span_start, span_end = (
                    spans.pop() if spans and start < spans[-1][1] else (start, end)
                )
                spans.append((span_start, max(span_end, end)))
        predicted |= {(post_index, span) for span in spans}
        tags = "".join(token["ent"] or "O" for token in tokens)
        gold |= {(post_index, entity.span()) for entity in regex.finditer("BI*", tags)}
    return f1(gold, predicted)


def check_split_compounds(rows, folder, min_accuracy_gain=None):
    counts = Counter(token for tokens in corpus(folder) for token in tokens)
    assert sorted(rows) == list(brute_force_splits(counts, read_lexicon(folder)))
    if min_accuracy_gain:
        lemmas = {row[0]: row[4] for row in rows}
        oov_tokens = [
            t
            for p in read_gold_posts(folder)
            for t in p["tokens"]
            if t["form"] in lemmas
        ]
        baseline_accuracy = np.mean(
            [token["form"] == token["lemma"] for token in oov_tokens]
        )
        assert (
            np.mean([lemmas[t["form"]] == t["lemma"] for t in oov_tokens])
            > baseline_accuracy + min_accuracy_gain
        )


def test_label_propagation_converges_over_multiple_hops(spark, monkeypatch):
    monkeypatch.setattr(word_classes, "TOLERANCE", 0.001)
    edges = [
        ("known", "ADJ", "a"),
        ("near", None, "a"),
        ("near", None, "b"),
        ("far", None, "b"),
    ]
    edges += [("verb", "VERB", "c"), ("other", None, "c"), ("alone", None, "d")]
    scores_df = word_classes.propagate_labels(
        table(edges, "word string, pos string, cue string")
    )
    scores = {(word, pos): score / 1e6 for word, pos, score in scores_df.collect()}
    assert set(scores) == {("near", "ADJ"), ("far", "ADJ"), ("other", "VERB")}
    # Solve for the fixed point of near = p (1 + near / 10) / 1.2 + (1 - p) (near + far) / 3 = 2 far.
    cue_weights = (1.3 / 1.45) ** 12, (0.3 / 0.45) ** 12
    p = cue_weights[0] / sum(cue_weights)
    near = p / 1.2 / (1 - p / 12 - (1 - p) / 2)
    assert [scores["near", "ADJ"], scores["far", "ADJ"]] == pytest.approx(
        [near, near / 2], abs=0.003
    )


def test_feature_extraction_uses_enrichment_output(spark, tmp_path):
    lexicon = [
        *NOUNS,
        ("lustig", "lustig", "ADJ"),
        ("mutig", "mutig", "ADJ"),
        ("im", None, None),
    ]
    posts = [
        post(1, 1, "Zorna im Haustag"),
        post(2, 1, "Lustig , saftig Haustage , Zorna"),
    ]
    archive = write_archive(
        tmp_path, posts=posts, profiles=[profile(1)], lexicon=lexicon
    )
    (tmp_path / "roster.json").write_text(roster_json((1, None)))
    roster_path, enriched_path, output_path = (
        f"{tmp_path}/{name}" for name in ("roster.json", "mined", "out")
    )
    assert cli.main(["enrich", archive, enriched_path]) == 0
    assert set(
        collect_sorted_rows(read_tables(spark, f"{enriched_path}/words")["lexicon"])
    ) > set(lexicon)
    assert (
        cli.main(
            ["features", archive, roster_path, output_path, "--enriched", enriched_path]
        )
        == 0
    )
    features_df = read_tables(spark, output_path)["features"]
    assert collect_sorted_rows(
        features_df, "vocab_size", "adjectives", "named_entities"
    ) == [(2.5, 1, 1)]


def test_label_propagation_broadcasts_only_high_degree_cues(spark, monkeypatch):
    broadcast_row_counts = []
    original_broadcast = word_classes.F.broadcast

    def record_broadcast(df):
        broadcast_row_counts.append(df.count() if "mass" in df.columns else 0)
        return original_broadcast(df)

    words = [
        (f"w{n}", [None, "ADJ", None, "VERB"][n % 4], f"stem{n // 2}")
        for n in range(200)
    ]
    edges = [(word, pos, cue) for word, pos, stem in words for cue in (stem, "-en")]
    edges_df = table(edges, "word string, pos string, cue string")
    expected_rows = collect_sorted_rows(word_classes.propagate_labels(edges_df))
    monkeypatch.setattr(word_classes, "WIDE_CUES", 10)
    monkeypatch.setattr(word_classes.F, "broadcast", record_broadcast)
    assert (
        collect_sorted_rows(word_classes.propagate_labels(edges_df)) == expected_rows
        and len(expected_rows) == 200
    )
    assert max(broadcast_row_counts) == 2
