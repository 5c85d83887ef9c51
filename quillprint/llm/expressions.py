"""SQL expressions shared by several operators."""

from quillprint.functions import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: str) -> str:
    """Return a SQL expression that splits ``text`` into words on ASCII whitespace."""
    return f"regexp_extract_all({text}, r'{WORD_PATTERN}', 0)"


def prefix_scan(values: str, combine_template: str) -> str:
    """Return a SQL expression for the inclusive prefix scan (running totals) of an array.

    ``combine_template`` combines two values and has a ``{}`` placeholder for each. Every pass
    doubles the stride, so the scan is O(n log n); appending to an array of totals would be O(n^2).
    """
    combine_expr = combine_template.format(
        "total", "totals[place - shiftleft(1, pass)]"
    )
    return let(
        "summands",
        values,
        f"""aggregate(
            sequence(0, CAST(log2(greatest(size(summands), 1)) AS int)),
            summands,
            (totals, pass) ->
                transform(totals, (total, place) -> IF(place < shiftleft(1, pass), total, {combine_expr})))
        """,
    )
