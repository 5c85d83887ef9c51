"""Spark SQL expression builders.

Builders take and return SQL strings for use in ``selectExpr``, ``where`` or ``expr``. Strings can
be nested inside SQL lambdas and reach the JVM in one call, which keeps planning fast for wide
queries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg``: ``named_columns(n_posts="count(*)")``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def quoted(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaping ``$`` to prevent variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
