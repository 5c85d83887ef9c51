"""Five-stage pipeline that turns raw documents into a sharded training mix.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input schema, including extra columns, and empty input gives empty output.
No stage truncates texts, regardless of their length.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quillprint.llm import decontamination, language, mixing, queries, sharding, simhash
from quillprint.operators.skew import repartition_small_input
from quillprint.session import build_session, store
from quillprint.sources.filesystem import FileSystem
from quillprint.sources.outputs import read_tables, write_tables


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no confidently identified language.

    The model is trained on the labelled rows. Duplicates and rows with a null label or id are
    scored by their text like any other row. A tie between two languages counts as unidentified.
    """
    docs = repartition_small_input(docs)
    model = language.fit_languages(docs.filter(f"NOT {queries.IS_HELD_OUT}"))
    return language.filter_by_language_score(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates, ordering null ids last.

    Exact duplicates are also removed, and all texts without words form one group.
    """
    return simhash.drop_near_duplicates(repartition_small_input(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.decontaminate(repartition_small_input(docs), benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole rows, at most twice each, so each source's word share approximates its weight.

    Null is treated as a separate source, texts without words are dropped, and duplicate rows are
    sampled individually. Ties in the random order are broken by id. The output is not
    repartitioned, since the next stage shuffles it anyway.
    """
    weights = mixing.round_robin_weights(*queries.SOURCE_WEIGHTS)
    return mixing.plan_mix(
        repartition_small_input(docs), weights, queries.MIX_CONFIG
    ).apply(docs, gather=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including null texts and duplicates, a ``shard`` and a ``slot`` within it.

    Duplicates are assigned independently, and rows sharing an id are ordered by their text hash.
    The added columns, ``queries.SHARD_COLUMNS``, overwrite existing columns of the same name.
    """
    return queries.with_shard_columns(docs, scatter_copies=True)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Turn a corpus into shards, keeping each stage's result in a folder of its name."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the stages' results and the shards")
    parser.add_argument(
        "--resume", action="store_true", help="reuse the stages found there"
    )
    arguments = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    docs = spark.read.parquet(f"{arguments.corpus}/documents.parquet")
    *intermediate_stages, (_, last_stage) = STAGES
    reuse_output = arguments.resume
    for name, stage in intermediate_stages:
        path = f"{arguments.output}/{name}"
        reuse_output = reuse_output and FileSystem(spark, path).exists(path)
        if not reuse_output:
            write_tables(path, documents=stage(spark, docs, arguments.corpus))
        docs = read_tables(spark, path)["documents"]
    shards_path = f"{arguments.output}/shards"
    sharding.write_shards(
        last_stage(spark, docs, arguments.corpus), shards_path, position="slot"
    )
    print(shards_path)


if __name__ == "__main__":
    main()
