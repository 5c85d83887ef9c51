"""Helpers that execute a DataFrame and read runtime metrics from its physical plan."""

import re
from collections import Counter


def _walk_operators(node):
    yield node
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif name.endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [node.children().apply(n) for n in range(node.children().size())]
    for child in children:
        yield from _walk_operators(child)


def _run(df, operator_prefix):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return [
        node
        for node in _walk_operators(plan)
        if node.nodeName().startswith(operator_prefix)
    ]


def max_shuffled_rows_by_keys(df):
    """Return the maximum rows written by a single shuffle, grouped by partitioning keys."""
    max_rows = {}
    for node in _run(df, "Exchange"):
        keys = " ".join(re.findall(r"(\w+)#\d+", node.outputPartitioning().toString()))
        max_rows[keys] = max(
            max_rows.get(keys, 0), node.metrics().apply("shuffleRecordsWritten").value()
        )
    return max_rows


def count_scanned_rows(df):
    """Return the number of rows read from Parquet files."""
    scans = _run(df, "Scan parquet")
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_scanned_files(df):
    """Return the number of Parquet files scanned."""
    return sum(
        scan.metrics().apply("numFiles").value() for scan in _run(df, "Scan parquet")
    )


def max_shuffled_rows_by_column(df):
    """Map each shuffled column to the row count of the largest shuffle that includes it."""
    max_rows = Counter()
    for node in _run(df, "Exchange"):
        num_rows = node.metrics().apply("shuffleRecordsWritten").value()
        max_rows |= Counter(dict.fromkeys(node.schema().fieldNames(), num_rows))
    return max_rows


def count_column_shuffles(df, column):
    """Return the number of shuffles that include the column."""
    return sum(column in node.schema().fieldNames() for node in _run(df, "Exchange"))


def get_shuffle_partition_counts(df, column):
    """Return the partition count of each shuffle that includes the column."""
    exchanges = (
        node for node in _run(df, "Exchange") if column in node.schema().fieldNames()
    )
    return [node.numPartitions() for node in exchanges]
