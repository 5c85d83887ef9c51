"""Vector arithmetic on array columns."""

from collections.abc import Iterable
from datetime import date

from quillprint.functions import quoted


def total(vector: str) -> str:
    """Sum the elements of a vector."""
    return f"aggregate({vector}, 0D, (so_far, element) -> so_far + element)"


def gaps(left: str, right: str) -> str:
    """Compute the element-wise absolute differences of two vectors."""
    return f"zip_with({left}, {right}, (a, b) -> abs(a - b))"


def dot(left: str, right: str) -> str:
    """Compute the dot product of two vectors."""
    return total(f"zip_with({left}, {right}, (a, b) -> a * b)")


def l1_distance(left: str, right: str) -> str:
    """Compute the L1 (Manhattan) distance between two vectors."""
    return total(gaps(left, right))


def collect_by_position(value: str) -> str:
    """Aggregate values into an array ordered by ``position``; the inverse of ``posexplode``."""
    return f"sort_array(collect_list(struct(position, {value} AS element))).element"


def array(elements: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(elements)})"


def double_array(values: Iterable[float]) -> str:
    """Build an array literal of doubles, which must be finite."""
    return array(f"{float(value)!r}D" for value in values)


def string_array(values: Iterable[str]) -> str:
    """Build an array literal of strings."""
    return array(map(quoted, values))


def date_array(values: Iterable[date]) -> str:
    """Build an array literal of dates."""
    return array(f"DATE '{value.isoformat()}'" for value in values)
