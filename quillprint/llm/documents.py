"""Helpers for building document keys and joining per-document results back to the input rows.

Operators work on narrow tables keyed by ``document``, a struct of the id and a hash of the text.
Rows with different texts therefore get distinct keys even if their ids are null or equal, while
duplicate rows share a result.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, struct

from quillprint.operators.skew import broadcast_if_small, with_shuffled_position
from quillprint.session import store

TEXT = "coalesce(CAST(text AS string), '')"
VALID_TEXT = f"make_valid_utf8({TEXT})"


def document_key(*extra_columns: str) -> str:
    """Return the SQL expression for the document key, hashing ``extra_columns`` with the text."""
    hash_inputs = ", ".join([TEXT, *extra_columns])
    return f"named_struct('doc_id', CAST(doc_id AS long), 'text_hash', xxhash64({hash_inputs}))"


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the ``document`` key and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(f"{document_key()} AS document", f"{TEXT} AS text")


def pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Like ``select_keyed_text``, but preserve all other columns in the struct ``own``."""
    return docs.selectExpr(
        f"{document_key()} AS document",
        f"{TEXT} AS text",
        "struct(* EXCEPT (text)) AS own",
    )


def restore_passthrough_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Select the columns in ``own``, then the result columns, which override any of equal name."""
    passthrough_columns = [
        name
        for name in df.schema["own"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(col("own")[name].alias(name) for name in passthrough_columns), *result_columns
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_duplicate_index(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add ``output_col``, a zero-based index within each group of the ``key`` expression.

    Identical rows have no column to salt on, so they are first materialized with a unique row id.
    This spreads a large group across many tasks and keeps the numbering stable on task retries.
    """
    row_id = monotonically_increasing_id().alias("serial")
    keyed_df = df.select(struct("*").alias("row"), expr(key).alias("key"), row_id)
    numbered_df = with_shuffled_position(
        store(keyed_df, "copies"), "key", "serial", seed=0
    )
    return numbered_df.select("row.*", col("position").alias(output_col))


def join_to_documents(
    docs: DataFrame, results: DataFrame, how: str, key: str = document_key()
) -> DataFrame:
    """Join ``docs`` to per-document ``results``, broadcast if small to avoid shuffling the text."""
    struct_col = temp_column_name()
    packed_results = broadcast_if_small(results).select(struct("*").alias(struct_col))
    joined_df = docs.join(packed_results, expr(key) == col(struct_col)["document"], how)
    if how in ("left_semi", "left_anti"):
        return joined_df
    return unpack_struct(
        joined_df, struct_col, [name for name in results.columns if name != "document"]
    )


def unpack_struct(df: DataFrame, struct_col: str, fields: list[str]) -> DataFrame:
    """Flatten ``fields`` of ``struct_col`` into columns, replacing any with the same name."""
    columns = [col(struct_col)[name].alias(name) for name in fields]
    return df.drop(*fields).select("*", *columns).drop(struct_col)
