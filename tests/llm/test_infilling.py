"""Tests for fill-in-the-middle examples against plain string slicing. All texts are synthetic."""

import random
import re

import pytest

from quillprint.errors import InputError
from quillprint.llm import pieces
from quillprint.llm.documents import TEXT
from quillprint.llm.infilling import (
    InfillingConfig,
    apply_infilling,
    apply_infilling_per_context,
    restore_documents,
)
from tests.builders import collect_sorted_rows, table
from tests.llm.corpora import (
    documents,
    make_numbered_documents,
    prose,
    sha256,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    "\n",
    "\n\n\n",
    "a",
    "a\r\nb\r",
    "holds <M> one",
    "<\nP>\n<S\n",
    "é😀\n" * 9,
]
INFILLING_CONFIGS = [
    InfillingConfig(),
    InfillingConfig(seed=3, percent=60, spm_percent=20, unit="character"),
    InfillingConfig(sentinels=("«pre'»", "[${mid}]", "<\\suf>")),
]


def reference_infill(doc_id, text, settings):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if settings.unit == "line" else text
    digest = sha256(f"{settings.seed}:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(digest[start : start + 8], 16) for start in range(0, 32, 8))
    if (
        not text
        or h3 % 100 >= settings.percent
        or any(s in text for s in settings.sentinels)
    ):
        return len(units), "plain", None, None, text
    low, high = sorted(h % (len(units) + 1) for h in (h1, h2))
    parts = ["".join(part) for part in (units[:low], units[low:high], units[high:])]
    prefix, middle, suffix = (
        sentinel + part for sentinel, part in zip(settings.sentinels, parts)
    )
    if h4 % 100 < settings.spm_percent:
        return len(units), "spm", len(parts[0]), len(parts[1]), suffix + prefix + middle
    return len(units), "psm", len(parts[0]), len(parts[1]), prefix + suffix + middle


@pytest.mark.parametrize("settings", INFILLING_CONFIGS)
def test_examples_match_reference_and_round_trip(spark, settings):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("a\n\n<>PSMä😀 ", k=rng.randrange(30))) for _ in range(300)
    ]
    long_text = prose(1, 200_000).replace("a", "\n")
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS * 8, long_text]),
        (None, "x\ny"),
        *[(-1, "x\ny\nz")] * 2,
    ]
    examples_df = restore_documents(
        apply_infilling(documents(rows), settings), settings
    ).select(
        "*",
        pieces.sha256("pieces", TEXT, settings.sentinels).alias("streamed"),
        pieces.sha256("restoring_pieces", "output").alias("streamed_back"),
    )
    actual = examples_df.collect()
    assert [(row.doc_id, row.text) for row in actual] == rows
    assert {row.form for row in actual} == {"plain", "psm", "spm"}
    for row in actual:
        example = row.n_units, row.form, row.prefix_chars, row.middle_chars, row.output
        assert example == reference_infill(row.doc_id, row.text, settings)
        assert row.restored == (row.text or "")
        assert (row.streamed, row.streamed_back) == (
            sha256(row.output),
            sha256(row.restored),
        )
        assert len(row.pieces) == (1 if row.form == "plain" else 6)


def test_restore_requires_only_output_and_form_columns(spark):
    examples = [
        ("<P>a<S>c<M>b", "psm", "abc"),
        ("<S>c<P>a<M>b", "spm", "abc"),
        ("<P><S><M>", "psm", ""),
        ("<P>a<S>c<M>b", "plain", "<P>a<S>c<M>b"),
        ("<P>a<S>c<M>b", "spm", None),
        ("<P>a<S>c", "psm", None),
        ("x<P>a<S>c<M>b", "psm", None),
        ("abc", "other", None),
        (None, "plain", None),
    ]
    restored_df = restore_documents(table(examples, "output string, form string"))
    assert [row.restored for row in restored_df.collect()] == [
        row[2] for row in examples
    ]


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    docs = with_conflicting_columns(make_numbered_documents("")).selectExpr(
        "*", "1 AS form", "2 AS own", "3 AS cuts"
    )
    assert collect_sorted_rows(
        restore_documents(apply_infilling(docs)), "`a.b`", "own", "cuts", "form"
    ) == [("own a.b", 2, 3, "plain")]
    assert restore_documents(apply_infilling(documents([]))).count() == 0


def test_infill_and_restore_use_no_python_udfs_or_shuffles(spark, corpus):
    restored_df = restore_documents(
        apply_infilling(spark.read.parquet(f"{corpus}/documents.parquet"))
    )
    plan = restored_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Exchange", plan)


@pytest.mark.parametrize(
    "sentinels", [("<P>", "<P>", "<S>"), ("", "a", "b"), ("|p|", "a", "b")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(InputError):
        InfillingConfig(sentinels=sentinels)


def split_to_fit(text, max_chars):
    parts = []
    while len(text) > max_chars:
        end = text.rfind("\n", 0, max_chars) + 1 or max_chars
        parts.append(text[:end])
        text = text[end:]
    return [*parts, text]


@pytest.mark.parametrize("max_chars", [10, 16, 32_000])
def test_contexts_respect_max_chars_and_round_trip(spark, max_chars):
    rng = random.Random(max_chars)
    texts = [
        "".join(rng.choices("aä😀 \n", k=size)) for size in [*range(40), 5 * max_chars]
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "a😀" * max_chars]),
        *[(-1, "x\ny\nz" * 4)] * 2,
    ]
    expected = []
    for doc_id, text in rows:
        parts = split_to_fit(text or "", max_chars - 9)
        for n, part in enumerate(parts):
            *_, output = reference_infill(
                f"{doc_id}:{n}" if n else doc_id, part, InfillingConfig()
            )
            expected.append((doc_id, n, len(parts), output, part))
            assert len(output) <= max_chars
    examples_df = restore_documents(
        apply_infilling_per_context(
            with_conflicting_columns(documents(rows)), max_chars
        )
    )
    assert collect_sorted_rows(
        examples_df, "doc_id", "part", "n_parts", "output", "restored"
    ) == sorted(expected)
    assert apply_infilling_per_context(documents([]), max_chars).count() == 0


def test_rejects_context_that_only_fits_sentinels(spark):
    with pytest.raises(InputError):
        apply_infilling_per_context(make_numbered_documents("a"), 9)
