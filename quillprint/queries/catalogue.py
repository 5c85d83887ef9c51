"""Registry of report functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quillprint.queries import (
    analysis,
    annotation,
    classifier,
    features,
    learning,
    records,
    rosters,
    streams,
    text,
)

_MODULES = (
    classifier,
    rosters,
    records,
    text,
    features,
    analysis,
    streams,
    learning,
    annotation,
)

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
