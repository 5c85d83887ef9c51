"""Expressions for the 16 standard MBTI types and their four axes, one per letter position."""

from quillprint.functions.vectors import string_array

AXES = ("EI", "NS", "FT", "JP")

_STANDARD_TYPE_PATTERN = "^" + "".join(f"[{axis}]" for axis in AXES) + r"\z"


def is_standard_type(label: str) -> str:
    """Check whether the label is exactly one uppercase letter from each axis, in order."""
    return f"({label} RLIKE r'{_STANDARD_TYPE_PATTERN}')"


def axis_letter(label: str, axis: str) -> str:
    """Extract a standard type's letter for the given axis."""
    return f"substr({label}, int(array_position({string_array(AXES)}, {axis})), 1)"
