"""Detect and remove training documents that contain benchmark passages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quillprint.llm.documents import join_to_documents
from quillprint.llm.postings import PositionalIndex
from quillprint.operators.skew import broadcast_if_small
from quillprint.session import short_lived_folder, store

WINDOW_WORDS = 10


def overlap(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Measure how much of each indexed row matches ``window``-word n-grams of benchmark items.

    Returns ``document``, ``n_words``, ``n_hit`` (words covered by any match), the matching
    ``items`` (their ids, sorted as strings) and the ``passages`` with their word positions. See
    ``PositionalIndex.search`` for the matching rules.
    """
    prev_max_end_expr = """max(end) OVER (
        PARTITION BY document ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    """
    hits = (
        index.search(benchmark, window, slack)
        .distinct()
        .withColumn(
            "new_words",
            expr(f"greatest(end - greatest(start, {prev_max_end_expr}), 0)"),
        )
        .groupBy("document")
        .agg(
            expr("sum(new_words) AS n_hit"),
            expr("sort_array(collect_set(item_id)) AS items"),
            expr("sort_array(collect_list((start, end, item_id))) AS passages"),
        )
    )
    return (
        index.documents()
        .join(broadcast_if_small(store(hits, "hits")), "document", "left")
        .selectExpr(
            "document",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(items, array()) AS items",
            "coalesce(passages, array()) AS passages",
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slack: int = 0
) -> DataFrame:
    """Compute the ``overlap`` with a benchmark (``item_id``, ``text``) using a temporary index.

    Returns one row per input row, including duplicates and rows with null ids. Null and empty texts
    on either side have no words and never match. Duplicate items count once. An item with a null id
    contributes to ``n_hit`` but is not listed in ``items``. Other columns are ignored. Empty input
    yields empty output, and an empty benchmark yields no hits. Texts and items are never truncated.
    """
    with short_lived_folder(docs.sparkSession, "index") as temp_dir:
        index = PositionalIndex.build(docs, f"{temp_dir}/postings")
        return store(overlap(index, benchmark, window, slack), "overlap")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slack: int = 0
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, preserving all columns."""
    overlap_df = find_contamination(docs, benchmark, window, slack)
    return join_to_documents(
        docs, overlap_df.filter("n_hit > 0").select("document"), "left_anti"
    )
