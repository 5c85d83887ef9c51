"""Fixed-point arithmetic that gives deterministic results regardless of partitioning.

Features and centroids have five decimal places. Scaled to fixed-point units of 0.00001 they are
integers, which doubles add and subtract exactly, so rounding error cannot affect distance ties.
"""

from collections.abc import Sequence

from quillprint.functions import let

DECIMALS = 5
SCALE_FACTOR = 10**DECIMALS


def round_half_even(value: str) -> str:
    """Round to five decimal places using half-even (banker's) rounding."""
    return f"bround({value}, {DECIMALS})"


def from_fixed_point(scaled_value: str) -> str:
    """Convert a fixed-point value to the nearest value with five decimal places."""
    return f"(rint({scaled_value}) / {SCALE_FACTOR})"


def feature_vector(features: Sequence[str]) -> str:
    """Assemble the feature columns into an array of doubles, casting booleans to 0 or 1."""
    return "array(" + ", ".join(f"double(`{name}`)" for name in features) + ")"


def fixed_point_vector(features: Sequence[str]) -> str:
    """Assemble the feature columns into an array of fixed-point values.

    A value with more than five decimal places keeps its fractional part after scaling. Null and
    NaN fail the job, since they would otherwise silently corrupt every comparison.
    """
    scaled = f"cell * {SCALE_FACTOR}"
    return f"""transform({feature_vector(features)}, cell -> CASE
        WHEN cell IS NULL OR isnan(cell) THEN raise_error('A feature value is null or NaN.')
        WHEN {from_fixed_point(scaled)} = cell THEN rint({scaled})
        ELSE {scaled} END)"""


def exact(scaled_value: str) -> str:
    """Cast a fixed-point integer to decimal, so that sums are exact regardless of row count."""
    return f"CAST({scaled_value} AS decimal(28, 0))"


def divide_half_even(total: str, count: str) -> str:
    """Divide an integral decimal by a positive count, rounding half-even to an integral double."""
    should_round_up = f"rest * 2 > {count} OR rest * 2 = {count} AND quotient % 2 != 0"
    result = let(
        "quotient",
        f"({total} - rest) / ({count})",
        f"double(quotient + int({should_round_up}))",
    )
    return let("rest", f"pmod({total}, {count})", result)
