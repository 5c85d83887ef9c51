"""Span replacement that leaves the surrounding text unchanged."""

from collections.abc import Callable, Iterable
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, struct
from pyspark.sql.pandas.types import from_arrow_type

from quillprint.llm.batches import set_default_arrow_batch_size
from quillprint.llm.documents import VALID_TEXT, restore_passthrough_columns

Span = tuple[int, int]

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def replace(
    docs: DataFrame,
    find_spans: Callable[[str], Iterable[Span]],
    replacement: str,
    output_col: str,
) -> DataFrame:
    """Add the ``spans`` found in each text, and ``output_col`` with those spans replaced.

    Spans are half-open ranges of code points. They are returned sorted, with overlapping or
    adjacent spans merged. Null text is treated as empty. No shuffle is required.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    result_type = pa.struct({"spans": _SPANS_TYPE, output_col: pa.string()})

    def replace_spans(text: str) -> tuple[list[Span], str]:
        spans = _merge_spans(find_spans(text))
        unmatched_ranges = batched([0, *chain.from_iterable(spans), len(text)], 2)
        return spans, replacement.join(
            text[start:end] for start, end in unmatched_ranges
        )

    @arrow_udf(from_arrow_type(result_type))
    def replace_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array([replace_spans(text.as_py()) for text in texts], result_type)

    # Mark as nondeterministic so that filter pushdown does not evaluate the UDF twice.
    edited = replace_spans_udf.asNondeterministic()(expr(VALID_TEXT))
    edited_docs = docs.select(struct("*").alias("own"), edited.alias("edited"))
    return restore_passthrough_columns(
        edited_docs.select("own", "edited.*"), *result_type.names
    )


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
