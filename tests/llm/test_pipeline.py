"""End-to-end tests of the five pipeline stages on a synthetic corpus with known edge cases."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from quillprint.llm import mixing, privacy, queries, sharding
from quillprint.session import store
from tests.builders import collect_sorted_rows, table
from tests.llm.corpora import documents, prose, with_conflicting_columns

BENCHMARK_TEXT = prose(999, 12)
ALPHABETS = {"de": "rstuvwxyzäö", "en": "abcdefghijklmnop"}
CLEAN_DOCS = [
    (n, prose(n, 80, ALPHABETS[lang]), lang, source)
    for n, (lang, source) in enumerate(zip(["de", "en"] * 30, ["a", "b", None] * 20))
]
EDGE_CASE_DOCS = [
    (None, prose(100, 80), None, "a"),
    (101, prose(101, 150_000), None, "long"),
]
UNREADABLE_DOCS = [
    (200, None, "en", "a"),
    (201, "", None, None),
    (202, "12 34", "de", "b"),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (300, CLEAN_DOCS[1][1].upper(), "en", "b"),
    (301, f"{EDGE_CASE_DOCS[1][1]} x", None, "a"),
]
CONTAMINATED_DOCS = [(400, f"{prose(400, 40)} {BENCHMARK_TEXT}", "en", "a")]


@pytest.fixture
def folder(spark, tmp_path):
    table([(1, BENCHMARK_TEXT)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def ids(rows):
    return Counter(row[0] for row in rows)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    input_df = with_conflicting_columns(
        documents(
            CLEAN_DOCS
            + EDGE_CASE_DOCS
            + UNREADABLE_DOCS
            + DUPLICATE_DOCS
            + CONTAMINATED_DOCS
        )
    )
    results = [input_df]
    for name, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], folder), name))
    assert all(result.dtypes == input_df.dtypes for result in results[:-1])
    _, filtered, deduplicated, decontaminated, mixed, sharded = (
        ids(collect_sorted_rows(r, "doc_id")) for r in results
    )
    assert filtered == ids(
        CLEAN_DOCS + EDGE_CASE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    assert deduplicated == ids(CLEAN_DOCS + EDGE_CASE_DOCS + CONTAMINATED_DOCS)
    assert decontaminated == ids(CLEAN_DOCS + EDGE_CASE_DOCS)
    assert mixed == sharded == decontaminated + decontaminated - ids(EDGE_CASE_DOCS[1:])
    assert results[-1].select("shard", "slot").distinct().count() == sharded.total()


@pytest.mark.parametrize(
    ("stage", "wanted"),
    [
        (corpus_pipeline.drop_near_duplicates, {None: 1, 0: 1, 200: 1}),
        (corpus_pipeline.decontaminate, {None: 1, 0: 2, 200: 1, 201: 1}),
        (corpus_pipeline.shard, {None: 1, 0: 2, 200: 1, 201: 1}),
        (corpus_pipeline.mix_sources, None),
    ],
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, folder, stage, wanted
):
    input_df = with_conflicting_columns(
        documents(
            [CLEAN_DOCS[0], CLEAN_DOCS[0], EDGE_CASE_DOCS[0], *UNREADABLE_DOCS[:2]]
        )
    )
    id_counts = ids(collect_sorted_rows(stage(spark, input_df, folder), "doc_id"))
    assert (
        id_counts == wanted
        if wanted
        else (set(id_counts), id_counts.total()) == ({None, 0}, 5)
    )


def test_resume_skips_completed_stages(spark, folder, monkeypatch):
    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.where("doc_id < 10")

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        if len(calls) == 2:
            raise KeyboardInterrupt
        return docs

    calls = []
    documents(CLEAN_DOCS).write.parquet(f"{folder}/documents.parquet")
    stages = [
        ("first", first_stage),
        ("second", second_stage),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(KeyboardInterrupt):
        corpus_pipeline.main([folder, f"{folder}/out"])
    corpus_pipeline.main([folder, f"{folder}/out", "--resume"])
    assert calls == ["first", "second", "second"]
    assert ids(
        collect_sorted_rows(spark.read.parquet(f"{folder}/out/shards"), "doc_id")
    ) == ids(CLEAN_DOCS[:10])


def test_empty_corpus(spark, folder):
    documents([]).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()


@pytest.mark.parametrize(
    "report",
    [
        queries.personal_data,
        queries.document_shards,
        queries.document_quality,
        queries.source_mix,
    ],
)
def test_sql_only_reports_use_no_python_udfs_or_cross_joins(
    spark, data_dir, capsys, monkeypatch, report
):
    def explain_and_store(df, purpose):
        df.explain()
        return store(df, purpose)

    for module in (mixing, privacy, sharding):
        monkeypatch.setattr(module, "store", explain_and_store)
    report(spark, str(data_dir / "sf0.001")).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
