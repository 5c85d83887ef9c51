"""Custom exceptions raised by jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException


class InputError(ValueError):
    """Raised when a job's input paths, tables or model are missing or unusable."""


@contextmanager
def must_exist(path: str) -> Iterator[None]:
    """Re-raise Spark's ``PATH_NOT_FOUND`` error as an ``InputError`` that names ``path``."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise InputError(f"There is no file at {path}.") from error
