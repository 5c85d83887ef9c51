"""Render an HTML element tree as plain text, with block spacing, lists and aligned tables."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

from quillprint.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    PARAGRAPH_TAGS,
    Element,
)

# Maximum spans allowed by the HTML spec.
_MAX_SPANS = {"colspan": 1000, "rowspan": 65534}
_GUTTER = 2
_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_BLOCK_DISPLAYS = ("block", "flex", "grid", "list-item")
_PREFORMATTED_TAGS = ("listing", "pre", "textarea", "xmp")
_SPACE_SEPARATED_TAGS = CELL_TAGS | {"button", "input", "option", "select", "textarea"}
_TEXT_INPUT_TYPES = (
    "button",
    "email",
    "number",
    "reset",
    "search",
    "submit",
    "tel",
    "text",
    "url",
)


class Layout(NamedTuple):
    """Layout limits that bound the amount of added whitespace. Text is never truncated.

    A line longer than ``column_width`` overflows its column, and the remaining cells in the row
    start below it, each in its own column. Columns beyond ``table_width`` wrap onto additional
    lines and stay aligned. Indentation is capped at ``max_indent``. Tables nested inside
    ``aligned_nesting`` or more other tables are rendered unaligned, with cells in reading order.
    """

    column_width: int = 120
    table_width: int = 2000
    max_indent: int = 64
    aligned_nesting: int = 16


class _Canvas:
    """A line buffer. Spaces and blank lines are deferred until text follows, so they collapse."""

    def __init__(self, layout: Layout, nesting: int = 0):
        self.layout = layout
        self.nesting = nesting
        self.indent = ""
        self.marker = ""
        self.counters = []
        self._lines = []
        self._line = []
        self._owes_space = False
        self._owed_blanks = 0

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            for index, line in enumerate(text.split("\n")):
                if index:
                    self.break_line()
                self._put(line)
        else:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            self._owes_space |= text.startswith(" ")
            self._put(text.strip(" "))
            self._owes_space |= text.endswith(" ")

    def break_line(self) -> None:
        self._owed_blanks += not self._line
        self.end_block(0)

    def end_block(self, margin: int) -> None:
        if self._line:
            self._lines.append("".join(self._line).replace("\xa0", " ").rstrip())
            self._line = []
        self._owed_blanks = max(self._owed_blanks, margin)

    def finish(self) -> list[str]:
        self.end_block(0)
        return self._lines

    def _put(self, text: str) -> None:
        if not text:
            return
        if not self._line:
            self._lines += [""] * self._owed_blanks if self._lines else []
            self._line.append(self.marker.rjust(len(self.indent)))
            self.marker, self._owed_blanks = "", 0
        elif self._owes_space:
            self._line.append(" ")
        self._line.append(text)
        self._owes_space = False


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]
    align: str


def render(root: Element, layout: Layout = Layout()) -> str:
    """Render a tree as text, using a stack of generators to avoid recursion on deep trees."""
    canvas = _Canvas(layout)
    stack = [_render_element(root, canvas, False)]
    while stack:
        if child_renderer := next(stack[-1], None):
            stack.append(child_renderer)
        else:
            stack.pop()
    return "\n".join(canvas.finish())


def _render_element(element: Element, canvas: _Canvas, preformatted: bool) -> Iterator:
    tag, outer_indent = element.tag, canvas.indent
    if "white-space" in element.style:
        preformatted = element.style["white-space"].startswith(("pre", "break"))
    elif tag in _PREFORMATTED_TAGS:
        preformatted = True
    margin = _get_block_margin(element, nested=bool(canvas.counters))
    _write_separator(element, canvas, margin)
    _open(element, canvas)
    if tag == "table" and canvas.nesting < canvas.layout.aligned_nesting:
        yield _render_table(element, canvas)
    else:
        for index, child in enumerate(element.children):
            if not isinstance(child, str):
                yield _render_element(child, canvas, preformatted)
            elif index == 0 and tag in _PREFORMATTED_TAGS:
                canvas.write(child.removeprefix("\n"), preformatted)
            else:
                canvas.write(child, preformatted)
    _write_separator(element, canvas, margin)
    canvas.indent = outer_indent
    if tag in LIST_TAGS:
        canvas.counters.pop()
    elif tag == "li":
        canvas.marker = ""


def _get_block_margin(element: Element, nested: bool) -> int | None:
    """Return the number of blank lines around a block, or ``None`` for an inline element."""
    display = element.style.get("display", "")
    if display.startswith("inline") and element.tag != "table":
        return None
    if element.tag in BLOCK_TAGS or element.tag == "tr" or display in _BLOCK_DISPLAYS:
        return int(
            element.tag in PARAGRAPH_TAGS and not (nested and element.tag in LIST_TAGS)
        )
    return None


def _write_separator(element: Element, canvas: _Canvas, margin: int | None) -> None:
    if margin is not None:
        canvas.end_block(margin)
    elif element.tag in _SPACE_SEPARATED_TAGS:
        canvas.write(" ", False)


def _open(element: Element, canvas: _Canvas) -> None:
    """Render the line break, bullet, indent or input value that precedes an element's content."""
    tag = element.tag
    if tag == "br":
        canvas.break_line()
    elif tag in LIST_TAGS:
        canvas.counters.append(
            _get_int_attribute(element, "start", 1) if tag == "ol" else None
        )
    elif tag == "li":
        bullet = "* "
        if canvas.counters and canvas.counters[-1] is not None:
            number = _get_int_attribute(element, "value", canvas.counters[-1])
            bullet, canvas.counters[-1] = f"{number}. ", number + 1
        canvas.marker += bullet
        canvas.indent = (canvas.indent + " " * len(bullet))[: canvas.layout.max_indent]
    elif tag in ("blockquote", "dd"):
        canvas.indent = (canvas.indent + "  ")[: canvas.layout.max_indent]
    elif (
        tag == "input"
        and element.attributes.get("type", "text").lower() in _TEXT_INPUT_TYPES
    ):
        canvas.write(
            element.attributes.get("value", "") if element.visible else "", False
        )


def _render_table(table: Element, canvas: _Canvas) -> Iterator:
    rows, next_free_row = [], defaultdict(int)
    for section in table.children:
        if section.tag == "caption":
            yield _render_element(section, canvas, False)
            continue
        for row in [section] if section.tag == "tr" else section.children:
            cells, column = [], 0
            for cell in (child for child in row.children if child.tag in CELL_TAGS):
                yield _render_element(
                    cell,
                    cell_canvas := _Canvas(canvas.layout, canvas.nesting + 1),
                    False,
                )
                while next_free_row[column] > len(rows):
                    column += 1
                colspan, rowspan = (_span(cell, name) for name in _MAX_SPANS)
                next_free_row.update(
                    dict.fromkeys(range(column, column + colspan), len(rows) + rowspan)
                )
                align = (
                    cell.style.get("text-align")
                    or cell.attributes.get("align", "").lower()
                )
                cells.append(_Cell(column, colspan, cell_canvas.finish(), align))
                column += colspan
            rows.append(cells)
    column_offsets = _compute_column_offsets(
        [cell for cells in rows for cell in cells], canvas.layout.column_width
    )
    for cells in rows:
        for line in _render_row_lines(cells, column_offsets, canvas.layout.table_width):
            canvas.write(line, True)
            canvas.break_line()


def _compute_column_offsets(cells: list[_Cell], column_width: int) -> list[int]:
    """Return each column's start offset. A spanning cell widens its last column if needed."""
    widths = [0] * max((cell.column + cell.span for cell in cells), default=0)
    for column, colspan, lines, _ in sorted(cells, key=lambda cell: cell.span):
        if lines:
            required_width = min(max(map(_width, lines)), column_width) + _GUTTER
            widths[column + colspan - 1] += max(
                required_width - sum(widths[column : column + colspan]), 0
            )
    return list(accumulate(widths, initial=0))


def _render_row_lines(
    cells: list[_Cell], column_offsets: list[int], table_width: int
) -> list[str]:
    line_fragments = defaultdict(list)
    line_widths = defaultdict(int)
    first_line = prev_wrap_index = 0
    for column, colspan, lines, align in cells:
        wrap_index, offset = divmod(column_offsets[column], table_width)
        if wrap_index != prev_wrap_index:
            first_line = len(line_fragments)
            prev_wrap_index = wrap_index
        cell_width = column_offsets[column + colspan] - column_offsets[column] - _GUTTER
        for line_index, line in enumerate(lines, first_line):
            padding = min(max(cell_width - _width(line), 0), table_width)
            start = offset + {"right": padding, "center": padding // 2}.get(align, 0)
            line_fragments[line_index] += [
                " " * (start - line_widths[line_index]),
                line,
            ]
            line_widths[line_index] = start + _width(line)
            if _width(line) > cell_width:
                first_line = line_index + 1
    return ["".join(line) for line in line_fragments.values()]


def _width(line: str) -> int:
    """Return the display width of a line in a monospace font."""
    if line.isascii():
        return len(line)
    base_characters = (
        character for character in line if not unicodedata.combining(character)
    )
    return sum(
        1 + (unicodedata.east_asian_width(character) in "WF")
        for character in base_characters
    )


def _get_int_attribute(element: Element, name: str, default: int) -> int:
    digits = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(name, ""))
    return int(digits[1]) if digits else default


def _span(cell: Element, name: str) -> int:
    return min(max(_get_int_attribute(cell, name, 1), 1), _MAX_SPANS[name])
