"""Compare reports with their equivalent DuckDB queries, where one exists."""

import duckdb
import pytest

from quillprint.llm import queries, sql
from tests.expected import assert_same_table

REPORTS_WITH_SQL = [
    queries.repeated_lines,
    queries.benchmark_overlap,
    queries.infilling_examples,
]


@pytest.mark.parametrize("report", REPORTS_WITH_SQL)
def test_report_matches_duckdb(spark, corpus, report):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus}/{name}.parquet").create_view(name)
        expected = connection.sql(
            getattr(sql, report.__name__.upper())
        ).to_arrow_table()
    assert_same_table(report(spark, corpus).toArrow(), expected)
