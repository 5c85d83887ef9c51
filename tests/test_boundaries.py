"""Tests for learned token and sentence boundaries and raw text annotation, on synthetic posts."""

import re
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest

from quillprint import cli
from quillprint.operators.features import compute_post_features
from quillprint.sources.outputs import read_tables
from tests.builders import post, collect_sorted_rows, table, write_archive
from tests.expected import expected
from tests.test_learning import read_annotated_posts, f1

TOKEN_FIELDS = ("form", "lemma", "pos", "ent", "sent_start")


def make_tagged_posts(*marked_texts):
    """Build tagged posts from markup: ``|`` splits adjacent tokens and ``^`` starts a sentence."""
    posts = []
    for marked_text in marked_texts:
        pieces = re.findall(r"[^|\s]+", marked_text)
        tokens = [
            {"form": piece.lstrip("^"), "sent_start": piece[0] == "^"}
            for piece in pieces
        ]
        posts.append(
            {
                "text_id": len(posts),
                "text": re.sub("[|^]", "", marked_text),
                "tokens": tokens,
            }
        )
    return table(posts, "tagged_posts")


def visible(text):
    return re.sub("[ \t\r\n]", "", text or "")


def group_by_post(rows):
    posts = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["text_id"], row["idx"])):
        assert row["idx"] == len(posts[row["text_id"]])
        posts[row["text_id"]].append(row | {"form": row.get("token", row.get("form"))})
    return posts


def aligned(posts):
    def is_aligned(text, forms):
        return forms and all(forms) and "".join(forms) == visible(text)

    return [
        p
        for p in posts
        if is_aligned(p["text"], [t and t["form"] for t in p["tokens"]])
    ]


def extract_span_annotations(posts):
    """Return a set of (text_id, character span, value) tuples for each annotation type."""
    annotations = defaultdict(set)
    for text_id, tokens in posts.items():
        offsets = list(accumulate((len(token["form"]) for token in tokens), initial=0))
        for token, span in zip(tokens, pairwise(offsets)):
            annotations["tokens"].add((text_id, span, True))
            annotations["lemmas"].add((text_id, span, token["lemma"]))
            annotations["pos"].add((text_id, span, token["pos"]))
            if span[0] and token["sent_start"] is not False:
                annotations["sentences"].add((text_id, span, token["sent_start"]))
        for entity in re.finditer(
            "BI*", "".join(token["ent"] or "O" for token in tokens)
        ):
            annotations["names"].add(
                (text_id, (offsets[entity.start()], offsets[entity.end()]), True)
            )
    return annotations


def compute_annotation_f1_scores(predicted_tokens, gold_posts):
    gold = extract_span_annotations({p["text_id"]: p["tokens"] for p in gold_posts})
    predicted = extract_span_annotations(
        {p["text_id"]: predicted_tokens[p["text_id"]] for p in gold_posts}
    )
    scores = {}
    for name in gold:
        unlabelled = {
            annotation[:2] for annotation in gold[name] if annotation[2] is None
        }
        labelled = (
            {a for a in annotations[name] if a[:2] not in unlabelled}
            for annotations in (gold, predicted)
        )
        scores[name] = f1(*labelled)
    return scores


def check_learned_tokenizer(rows, folder, max_error_rate):
    tokens_by_post = group_by_post(rows)
    posts = read_annotated_posts(folder, "test")
    forms = {
        p["text_id"]: [token["form"] for token in tokens_by_post[p["text_id"]]]
        for p in posts
    }
    assert all(row["token"] for row in rows)
    assert all("".join(forms[p["text_id"]]) == visible(p["text"]) for p in posts)
    mismatches = [
        forms[p["text_id"]] != [t["form"] for t in p["tokens"]] for p in aligned(posts)
    ]
    assert np.mean(mismatches) <= max_error_rate


def check_learned_sentence_splitter(rows, folder, min_f1, max_error_rate):
    tokens_by_post = group_by_post(rows)
    posts = read_annotated_posts(folder, "test")
    assert all(tokens[0]["prediction"] for tokens in tokens_by_post.values())
    assert len(rows) == sum(len(p["tokens"]) for p in posts)
    assert all(row["prediction"] is not None for row in rows)
    labelled = [row for row in rows if row["idx"] and row["gold"] is not None]
    starts = [
        {(r["text_id"], r["idx"]) for r in labelled if r[c]}
        for c in ("gold", "prediction")
    ]
    assert f1(*starts) >= min_f1
    assert len(
        {text_id for text_id, _ in starts[0] ^ starts[1]}
    ) <= max_error_rate * len(tokens_by_post)


def check_annotate_raw_archive(rows, folder, *min_f1_scores):
    assert not any(None in row.values() for row in rows)
    archive_tokens, check_tokens = (
        group_by_post(r for r in rows if r["part"] == p) for p in ("archive", "check")
    )
    tokens_by_text = {}
    for flat_post in (
        expected(folder, "flatten_posts").select(["post_id", "text"]).to_pylist()
    ):
        tokens = [
            tuple(token[field] for field in TOKEN_FIELDS)
            for token in archive_tokens[flat_post["post_id"]]
        ]
        assert "".join(token[0] for token in tokens) == visible(flat_post["text"])
        assert re.fullmatch("(BI*|O)*", "".join(token[3] for token in tokens))
        assert (not tokens or tokens[0][4]) and tokens_by_text.setdefault(
            flat_post["text"], tokens
        ) == tokens
    if not min_f1_scores:
        return
    scores = compute_annotation_f1_scores(
        check_tokens, aligned(read_annotated_posts(folder, "test"))
    )
    for name, min_f1 in zip(
        ("tokens", "sentences", "lemmas", "pos", "names"), min_f1_scores
    ):
        assert scores[name] >= min_f1, name
    for field in ("lemma", "pos"):
        counts_by_form = defaultdict(Counter)
        for token in (
            token
            for p in read_annotated_posts(folder, "train")
            for token in p["tokens"]
        ):
            counts_by_form[token["form"]][token[field]] += 1
        mode_by_form = {
            form: c.most_common(1)[0][0]
            for form, c in counts_by_form.items()
            if c.total() >= 5
        }
        assert (
            np.mean(
                [
                    r[field] == mode_by_form[r["token"]]
                    for r in rows
                    if r["token"] in mode_by_form
                ]
            )
            > 0.95
        )


SMALL_TRAINING_SET_THRESHOLDS = [(0.07,), (0.85, 0.15), (0.98, 0.85, 0.8, 0.85, 0.5)]
LARGE_TRAINING_SET_THRESHOLDS = [(0.03,), (0.93, 0.1), (0.995, 0.93, 0.93, 0.95, 0.8)]


@pytest.fixture(scope="module")
def learned(spark, tmp_path_factory):
    """Return an archive containing an annotator trained with two POS tags for ``fein``."""
    tagged_texts = [
        "der/DET fein/ADJ Tee/NOUN",
        "es/PRON geht/VERB fein/ADV ?!/PUNCT",
    ] * 20
    examples = [
        {
            "text_id": text_id,
            "subset_name": "train",
            "text": re.sub("/[A-Z]+", "", tagged_text),
            "tokens": [
                dict(zip(TOKEN_FIELDS, (form, form, pos, "O", False)))
                for form, pos in re.findall(r"(\S+)/(\S+)", tagged_text)
            ],
        }
        for text_id, tagged_text in enumerate(tagged_texts)
    ]
    posts = [post(1, 1, "der fein Tee"), post(2, 1, "es geht fein?!"), post(3, 1, None)]
    posts += [post(4, 1, "Tee", repost=True), post(5, None, "Tee")]
    archive = write_archive(
        tmp_path_factory.mktemp("raw"), posts=posts, tagged_posts=examples
    )
    assert cli.main(["learn", archive, f"{archive}/annotator", "--boundaries"]) == 0
    return archive


def test_annotate_writes_all_posts_with_context_dependent_pos_tags(spark, learned):
    assert (
        cli.main(["annotate", learned, f"{learned}/annotator", f"{learned}/out"]) == 0
    )
    annotated_df = read_tables(spark, f"{learned}/out/annotated")["posts"]
    assert collect_sorted_rows(annotated_df, "post_id", "tokens.pos") == [
        (1, ["DET", "ADJ", "NOUN"]),
        (2, ["PRON", "VERB", "ADV", "PUNCT"]),
        (3, []),
        (4, ["NOUN"]),
        (5, ["NOUN"]),
    ]
    features_df = read_tables(spark, f"{learned}/out/linguistic")["features"]
    assert collect_sorted_rows(
        features_df, "user_id", "tokens_count", "adjectives"
    ) == [(1, 7 / 3, 1 / 3)]
