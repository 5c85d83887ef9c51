"""Parse HTML into a tree of visible content, with browser-like recovery from malformed markup.

Optional end tags are implied, as are missing rows and tables around cells. Misplaced content in a
table is moved before the table (foster parenting), and a formatting element may end inside a block
that it contains. An unclosed formatting element closes with its parent. The tree is built
iteratively.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import pairwise

from quillprint.llm.html_styles import StyleIndex

# Element categories, as defined by the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
PARAGRAPH_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | set("blockquote dl figure hr listing p pre table xmp".split())
)
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    """address article aside caption center dd details dialog div dt fieldset figcaption footer
    form header hgroup legend li main nav search section summary""".split()
)
CELL_TAGS = frozenset("td th".split())
_ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
_TABLE_PART_TAGS = CELL_TAGS | _ROW_GROUP_TAGS | {"caption", "tr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)
_SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
# Elements that stay open when an enclosing formatting element ends.
_PERSISTENT_TAGS = BLOCK_TAGS | _SCOPE_TAGS | _TABLE_PART_TAGS | _FORMATTING_TAGS
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "button": ({"button"}, _SCOPE_TAGS),
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "dd": ({"dd", "dt"}, _SCOPE_TAGS | {"dl"}),
    "dt": ({"dd", "dt"}, _SCOPE_TAGS | {"dl"}),
    "option": ({"option"}, _SCOPE_TAGS | {"select"}),
    "rp": ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"}),
    "rt": ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"}),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?:"[^"]*+"?|'[^']*+'?)?+ )*+) >?
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_STYLE_TAG_PATTERN = re.compile("<style", re.IGNORECASE)


class Element:
    """A tree node whose ``children`` are elements and strings.

    A ``removed`` element is excluded from the tree. An element that is not ``visible`` stays in the
    tree without its own text, and its descendants can override that visibility.
    """

    __slots__ = (
        "tag attributes style children removed visible block_depth ended".split()
    )

    def __init__(self, tag: str, attributes: dict[str, str], style: dict[str, str]):
        self.tag = tag
        self.attributes = attributes
        self.style = style
        self.children = []
        self.removed = False
        self.visible = True
        self.block_depth = 0
        self.ended = False


def parse(html: str) -> tuple[str | None, Element]:
    """Return the page title (``None`` if missing) and the root of the visible content tree."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\0", "")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )
    builder = _TreeBuilder(StyleIndex(_extract_style_sheets(html)))
    title = None
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            builder.add_text(_decode_entities(html[position : match.start()]))
        position = match.end()
        closing, tag, raw_attrs = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            builder.end(tag)
            continue
        builder.start(tag, _parse_attributes(raw_attrs))
        if raw_attrs.endswith("/") and builder.in_foreign_content():
            builder.end(tag)
        elif tag in _RAW_TEXT_TAGS:
            end = _find_end_tag(html, tag, position)
            content = (
                html[position:end]
                if tag == "xmp"
                else _decode_entities(html[position:end])
            )
            if tag == "title" and title is None and not builder.in_foreign_content():
                title = " ".join(content.split())
            builder.add_text(content)
            position = end
    builder.add_text(_decode_entities(html[position:]))
    return title, builder.root


def _extract_style_sheets(html: str) -> Iterator[str]:
    """Yield embedded style sheets. They are read first because they also apply to earlier markup."""
    position = 0
    last_style_start = max(
        (tag.start() for tag in _STYLE_TAG_PATTERN.finditer(html)), default=-1
    )
    while position <= last_style_start and (
        match := _MARKUP_PATTERN.search(html, position)
    ):
        closing, tag, raw_attrs = match.groups("")
        position, tag = match.end(), tag.lower()
        if (
            (tag in _RAW_TEXT_TAGS or tag == "template")
            and not closing
            and not raw_attrs.endswith("/")
        ):
            position = _find_end_tag(html, tag, position)
            if tag == "style":
                sheet = html[match.end() : position]
                media = _parse_attributes(raw_attrs).get("media", "")
                yield (
                    sheet
                    if media in ("", "all", "screen")
                    else f"@media {media} {{{sheet}}}"
                )


def _find_end_tag(html: str, tag: str, position: int) -> int:
    """Return the offset of the next end tag for ``tag``, or the end of the input if there is none."""
    return (
        re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE).search(html, position).start()
    )


def _decode_entities(text: str) -> str:
    """Decode character references, truncating overlong numbers (invalid code points either way)."""
    if "&#" in text:
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return unescape(text)


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE_PATTERN.findall(raw_attrs)) if raw_attrs else ()
    return {
        name.lower(): _decode_entities("".join(values)) for name, *values in matches
    }


def _is_non_rendered(element: Element) -> bool:
    return (
        element.tag in _INVISIBLE_TAGS
        or "hidden" in element.attributes
        or element.style.get("display") == "none"
        or (element.tag == "dialog" and "open" not in element.attributes)
    )


class _TreeBuilder:
    """Build the tree using a stack of open elements and a per-tag index of their depths.

    An element that has ``ended`` before its descendants stays on the stack until they close.
    """

    def __init__(self, styles: StyleIndex):
        self.root = Element("", {}, {})
        self._styles = styles
        self._open = [self.root]
        self._depths = defaultdict(list)
        self._fleeting_depths = []

    def in_foreign_content(self) -> bool:
        return self._innermost(("svg", "math")) > 0

    def add_text(self, text: str) -> None:
        parent = self._open[-1]
        if text and parent.visible and not self._hides(parent, ""):
            self._attach(text, parent)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("head", "colgroup", "col"):
            return
        if tag in _TABLE_PART_TAGS:
            self._make_room_in_table(tag)
        elif tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        elif tag == "table":
            self._close({"table"}, _SCOPE_TAGS)
        elif tag in ("a", "nobr"):
            self._end_formatting(tag)
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_TAGS)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._pop_to(len(self._open) - 1)
        self._push(Element(tag, attributes, self._styles.of(tag, attributes)))
        if tag in _VOID_TAGS:
            self._pop_to(len(self._open) - 1)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start("br", {})
        elif tag == "p":
            if not self._close({"p"}, _SCOPE_TAGS):
                self._push(Element("p", {}, {}))
                self._pop_to(len(self._open) - 1)
        elif tag in _TABLE_PART_TAGS or tag == "table":
            self._close({tag}, ("table", "template"))
        elif tag == "template":
            self._close({tag}, ())
        elif tag in BLOCK_TAGS or tag in _SCOPE_TAGS or tag in _INVISIBLE_TAGS:
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag}, _SCOPE_TAGS - {"button"}
            )
        elif tag in _FORMATTING_TAGS:
            self._end_formatting(tag)
        elif (
            tag not in ("html", "body")
            and self._innermost({tag}) > self._open[-1].block_depth
        ):
            self._close({tag}, ())

    def _end_formatting(self, tag: str) -> None:
        """Close a formatting element, such as a link, leaving any blocks inside it open."""
        depth = self._innermost((tag,))
        if depth == len(self._open) - 1 > 0:
            self._pop_to(depth)
        elif depth > self._innermost(_SCOPE_TAGS - {"button"}):
            to_close = [self._open[depth]]
            while self._fleeting_depths and self._fleeting_depths[-1] > depth:
                to_close.append(self._open[self._fleeting_depths.pop()])
            for element in to_close:
                element.ended = True
                self._depths[element.tag].pop()
            if any(
                _is_non_rendered(element) or "visibility" in element.style
                for element in to_close
            ):
                self._reconsider(depth)
            self._pop_to(len(self._open))

    def _reconsider(self, depth: int) -> None:
        """Recompute the visibility of open elements from ``depth`` on after their ancestors change."""
        while self._open[depth].ended:
            depth -= 1
        still_open = (element for element in self._open[depth:] if not element.ended)
        for parent, element in pairwise(still_open):
            was_removed = element.removed
            self._inherit(element, parent)
            if was_removed and not element.removed:
                self._attach(element, parent)

    def _make_room_in_table(self, tag: str) -> None:
        """Close elements that cannot contain this table tag, and open any missing table or row."""
        if self._innermost({"table"}) <= self._innermost({"template"}):
            self.start("table", {})
        parent_tags = {"table"} | (
            _ROW_GROUP_TAGS if tag in CELL_TAGS or tag == "tr" else set()
        )
        self._pop_to(
            self._innermost(parent_tags | {"tr"} if tag in CELL_TAGS else parent_tags)
            + 1
        )
        if tag in CELL_TAGS and self._open[-1].tag != "tr":
            self._push(Element("tr", {}, {}))

    def _push(self, element: Element) -> None:
        parent = self._open[-1]
        tag = element.tag
        depth = len(self._open)
        self._inherit(element, parent)
        element.block_depth = (
            depth if tag in BLOCK_TAGS or tag in _SCOPE_TAGS else parent.block_depth
        )
        if not element.removed:
            self._attach(element, parent)
        if tag not in _PERSISTENT_TAGS:
            self._fleeting_depths.append(depth)
        self._depths[tag].append(depth)
        self._open.append(element)

    def _inherit(self, element: Element, parent: Element) -> None:
        element.removed = self._hides(parent, element.tag) or _is_non_rendered(element)
        visibility = element.style.get("visibility")
        element.visible = visibility == "visible" or (
            parent.visible and visibility not in ("hidden", "collapse")
        )

    def _attach(self, node: Element | str, parent: Element) -> None:
        in_table_structure = (
            parent.tag in ("table", "tr") or parent.tag in _ROW_GROUP_TAGS
        )
        if in_table_structure and (
            isinstance(node, str) or node.tag not in _TABLE_PART_TAGS
        ):
            self._open[self._innermost({"table"}) - 1].children.insert(-1, node)
        else:
            parent.children.append(node)

    @staticmethod
    def _hides(parent: Element, tag: str) -> bool:
        is_collapsed = parent.tag == "details" and "open" not in parent.attributes
        return parent.removed or (is_collapsed and tag != "summary")

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        depth = self._innermost(tags)
        in_scope = depth > 0 and (
            depth == len(self._open) - 1 or depth >= self._innermost(scope_tags)
        )
        if in_scope:
            self._pop_to(depth)
        return in_scope

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth or self._open[-1].ended:
            element = self._open.pop()
            if not element.ended:
                self._depths[element.tag].pop()
                if element.tag not in _PERSISTENT_TAGS:
                    self._fleeting_depths.pop()
