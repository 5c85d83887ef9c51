"""Fill-in-the-middle (FIM) examples for training a left-to-right model to infill text.

Each document is represented as a piece table whose single descriptor is split into prefix, middle
and suffix. The three sentinels bring this to six descriptors, and each FIM format is a permutation
of them. The inverse permutation restores the document. No shuffle is needed, and all random draws
are derived from the document id, so task retries produce the same examples.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import permutations, product
from typing import Literal

from pyspark.sql import DataFrame

from quillprint.errors import InputError
from quillprint.functions import let, named_columns, quoted
from quillprint.functions.vectors import array
from quillprint.llm import pieces
from quillprint.llm.documents import TEXT, restore_passthrough_columns

PLAIN = "plain"
# Indices 0-2 are the prefix, middle and suffix; indices 3-5 are their sentinels.
PIECE_ORDERS = {"psm": (3, 0, 5, 2, 4, 1), "spm": (5, 2, 3, 0, 4, 1)}

_DOC_ID_EXPR = "coalesce(string(doc_id), '')"
_NUM_PARTS = 3
_UNIT_COUNT_EXPRS = {
    "line": r"""octet_length(text) - octet_length(replace(text, '\n'))
        + int(text != '' AND NOT endswith(text, '\n'))""",
    "character": "length(text)",
}
_UNIT_BYTE_OFFSET_EXPRS = {
    "line": r"""least(
        octet_length(substring_index(text, '\n', units)) + int(units > 0), octet_length(text))""",
    "character": "octet_length(left(text, units))",
}


@dataclass(frozen=True)
class InfillingConfig:
    """Configuration for generating FIM examples.

    ``percent`` of the documents are transformed, and ``spm_percent`` of those put the suffix first.
    Split points fall on ``unit`` boundaries. The ``sentinels`` mark the prefix, middle and suffix.
    """

    seed: int = 7
    percent: int = 100
    spm_percent: int = 50
    unit: Literal["line", "character"] = "line"
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        if self.unit not in _UNIT_COUNT_EXPRS:
            raise InputError(f"The unit must be one of {', '.join(_UNIT_COUNT_EXPRS)}.")
        if len(self.sentinels) != _NUM_PARTS or self._sentinels_can_overlap():
            raise InputError(
                "Give three sentinels that can overlap neither each other nor a copy."
            )

    def _sentinels_can_overlap(self) -> bool:
        """Check if a sentinel and adjacent text could form another sentinel, preventing restoration."""
        return any(
            inner in outer for inner, outer in permutations(self.sentinels, 2)
        ) or any(
            second.startswith(first[start:])
            for first, second in product(self.sentinels, repeat=2)
            for start in range(1, len(first))
        )


def apply_infilling(
    docs_df: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add each document's FIM example as ``output`` and as a piece table, ``pieces``, over ``text``.

    Also adds ``form`` (psm, spm or plain), ``n_units``, and the code point counts ``prefix_chars``
    and ``middle_chars``, which are null for plain rows. Text stays plain if it is null (treated as
    empty), is empty, or contains a sentinel. Equal split points produce an empty middle. A null id
    is hashed as an empty string. Text is never truncated, duplicate rows get identical examples,
    and empty input gives empty output. Other columns are preserved unless overwritten by a result
    column of the same name.
    """
    return _build_examples(docs_df, config, _DOC_ID_EXPR)


def apply_infilling_per_context(
    docs_df: DataFrame, max_chars: int, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Like ``apply_infilling``, but generate one example per context-sized chunk of a document.

    A trainer that splits a long example at its context length separates the middle from its prefix
    and suffix. To avoid this, the text is chunked first, at the last line break that fits or else
    mid-line, so that no ``output`` exceeds ``max_chars`` code points. Each row has the chunk's
    ``text``, its index ``part``, and ``n_parts``. A document that fits in one chunk gets the same
    example as from ``apply_infilling``.
    """
    chunk_size = max_chars - len("".join(config.sentinels))
    if chunk_size < 1:
        raise InputError("A context must be longer than the three sentinels.")
    chunks_df = (
        docs_df.selectExpr(
            "struct(* EXCEPT (text)) AS own",
            f"{_split_into_chunks(chunk_size)} AS texts",
        )
        .selectExpr("own", "texts", "size(texts) AS n_parts")
        .selectExpr("own", "n_parts", "posexplode(texts) AS (part, text)")
    )
    key_expr = f"concat_ws(':', {_DOC_ID_EXPR}, nullif(part, 0))"
    return _build_examples(
        restore_passthrough_columns(chunks_df, "part", "n_parts", "text"),
        config,
        key_expr,
    )


def restore_documents(
    examples_df: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add each example's original text as ``restored``, using only ``output`` and ``form``.

    ``restoring_pieces`` is its piece table over ``output``. Both are null if the output is null,
    the form is unknown, or the form's sentinels are missing or out of order. Rows and other columns
    are handled as in ``apply_infilling``.
    """

    def sentinel_offsets(order: Sequence[int]) -> str:
        """Build SQL for the start and end byte offsets of each sentinel in the output."""
        sentinels = [
            config.sentinels[index - _NUM_PARTS]
            for index in order
            if index >= _NUM_PARTS
        ]
        return array(
            f"octet_length(substring_index(output, {quoted(sentinel)}, 1)) + {shift}"
            for sentinel in sentinels
            for shift in (0, len(sentinel.encode()))
        )

    parts = pieces.cut("whole[0]", [f"edges[{n}]" for n in range(1, 2 * _NUM_PARTS)])
    restored_pieces = _case_by_form(
        lambda order: pieces.permute(
            "parts", pieces.invert_permutation(order)[:_NUM_PARTS]
        )
    )
    is_valid = f"""output IS NOT NULL AND (form = '{PLAIN}'
        OR edges[0] = 0 AND edges = sort_array(edges) AND array_max(edges) <= whole[0].length)"""
    restored_df = (
        examples_df.selectExpr("struct(*) AS own", "output", "form")
        .select(
            "*",
            *named_columns(
                whole=pieces.whole("output"),
                edges=_case_by_form(sentinel_offsets, plain="NULL"),
            ),
        )
        .selectExpr("*", f"{parts} AS parts")
        .selectExpr("*", f"if({is_valid}, {restored_pieces}, NULL) AS restoring_pieces")
        .selectExpr("*", f"{pieces.render('restoring_pieces', 'output')} AS restored")
    )
    return restore_passthrough_columns(restored_df, "restoring_pieces", "restored")


def _build_examples(
    docs_df: DataFrame, config: InfillingConfig, key_expr: str
) -> DataFrame:
    """Build a FIM example for each row, deriving its random draws from a hash of ``key_expr``."""
    digest = f"sha2(concat('{config.seed:d}:', {key_expr}), 256)"
    draws = array(
        f"bigint(conv(substr(digest, {8 * n + 1}, 8), 16, 10))" for n in range(4)
    )
    contains_sentinel = " OR ".join(
        f"contains(text, {quoted(sentinel)})" for sentinel in config.sentinels
    )
    form = f"""CASE
        WHEN text = '' OR draws[2] % 100 >= {config.percent:d} OR {contains_sentinel} THEN '{PLAIN}'
        WHEN draws[3] % 100 < {config.spm_percent:d} THEN 'spm'
        ELSE 'psm' END"""
    split_points = (
        "sort_array(transform(slice(draws, 1, 2), draw -> int(draw % (n_units + 1))))"
    )
    offsets = (
        f"transform({split_points}, units -> {_UNIT_BYTE_OFFSET_EXPRS[config.unit]})"
    )
    parts = pieces.cut("whole[0]", ["offsets[0]", "offsets[1]"])

    def count_chars(part_index: int) -> str:
        content = pieces.render(f"array(parts[{part_index}])", "text")
        return f"if(form = '{PLAIN}', NULL, bigint(length({content})))"

    examples_df = (
        docs_df.selectExpr("struct(*) AS own", f"{TEXT} AS text", f"{digest} AS digest")
        .selectExpr(
            "*",
            f"{draws} AS draws",
            f"bigint({_UNIT_COUNT_EXPRS[config.unit]}) AS n_units",
        )
        .select(
            "*", *named_columns(form=form, offsets=offsets, whole=pieces.whole("text"))
        )
        .selectExpr(
            "*", f"concat({parts}, {pieces.sentinel_pieces(config.sentinels)}) AS parts"
        )
        .selectExpr(
            "*",
            f"{_case_by_form(lambda order: pieces.permute('parts', order))} AS pieces",
        )
        .select(
            "*",
            *named_columns(prefix_chars=count_chars(0), middle_chars=count_chars(1)),
        )
        .selectExpr(
            "*", f"{pieces.render('pieces', 'text', config.sentinels)} AS output"
        )
    )
    result_columns = (
        "n_units",
        "form",
        "prefix_chars",
        "middle_chars",
        "pieces",
        "output",
    )
    return restore_passthrough_columns(examples_df, *result_columns)


def _split_into_chunks(chunk_size: int) -> str:
    """Build SQL that splits the text into chunks of at most ``chunk_size`` code points.

    Any two consecutive chunks together exceed ``chunk_size``.
    """
    head = f"left(string(substring(content, cut.done + 1, {4 * chunk_size})), {chunk_size})"
    complete_lines = (
        r"left(head, length(head) - length(substring_index(head, '\n', -1)))"
    )
    is_last = "cut.done + octet_length(head) = length(content)"
    chunk = let(
        "head",
        head,
        f"if({is_last}, head, coalesce(nullif({complete_lines}, ''), head))",
    )
    next_state = """named_struct(
        'done', cut.done + octet_length(part), 'parts', array_append(cut.parts, part))"""
    chunks = f"""aggregate(
        sequence(0, 2 * (length(content) DIV {chunk_size}) + 1),
        named_struct('done', 0, 'parts', CAST(array() AS array<string>)),
        (cut, n) -> if(n > 0 AND cut.done = length(content), cut, {let("part", chunk, next_state)}),
        cut -> cut.parts)"""
    return let("content", f"binary({TEXT})", chunks)


def _case_by_form(
    build_expr: Callable[[Sequence[int]], str], plain: str = "whole"
) -> str:
    """Build a CASE expression on ``form``, applying ``build_expr`` to each form's piece order."""
    cases = " ".join(
        f"WHEN '{form}' THEN {build_expr(order)}"
        for form, order in PIECE_ORDERS.items()
    )
    return f"CASE form {cases} WHEN '{PLAIN}' THEN {plain} END"
