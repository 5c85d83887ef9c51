"""Helpers to compute expected results with DuckDB and compare report output against them."""

from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from quillprint.queries import sql
from quillprint.sources.archive import SCHEMAS


@cache
def expected(folder, name):
    """Run the named SQL statement on an archive in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            connection.read_parquet(
                f"{path}/*" if path.is_dir() else str(path)
            ).create_view(table)
        return connection.sql(sql.build_statement(name)).to_arrow_table()


def assert_same_table(actual, reference):
    """Assert equal column names, types and rows, with a small tolerance for doubles."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in reference.schema
    ]
    assert len(actual) == len(reference)
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    actual, reference = actual.sort_by(sort_keys), reference.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        reference_col = reference[field.name]
        if field.type == pa.float64():
            assert actual_col.null_count == reference_col.null_count, field.name
            np.testing.assert_allclose(
                actual_col, reference_col, rtol=1e-11, atol=1e-12, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == reference_col.to_pylist(), field.name
