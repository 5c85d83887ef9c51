"""Resolve the CSS properties that control the visibility and layout of an element's text.

Rules from embedded style sheets cascade by importance, specificity and source order. A rule is
``certain`` if it selects only by tag, class and id. Other rules depend on the element's context,
its state or the screen size; to avoid losing content, they can reveal text but never hide it.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

_COMMENT_OR_STRING_PATTERN = re.compile(
    r"""/\*.*?(?:\*/|\Z)|(?<!\\)(?:"[^"\n]*+"|'[^'\n]*+')""", re.DOTALL
)
_ARGUMENTS_PATTERN = re.compile(r"\((?:.*\)|.*)", re.DOTALL)
_SIMPLE_SELECTOR_PATTERN = re.compile(r"[.#]?(?:[\w-]|\\.)++")
_COMPOUND_SELECTOR_PATTERN = re.compile(rf"(?:{_SIMPLE_SELECTOR_PATTERN.pattern})*+")
_PSEUDO_ELEMENT_PATTERN = re.compile(r"::|:(?:before|after)\b")
_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align)\s*+:\s*+([a-z-]+)[^;!]*+(!?)"
)
_HIDDEN_VALUES = ("none", "hidden", "collapse")
_INLINE_SPECIFICITY = (float("inf"),)


class _Declaration(NamedTuple):
    """A CSS declaration. Instances sort in ascending order of cascade precedence."""

    important: bool
    specificity: tuple
    order: tuple[int, int]
    name: str
    value: str
    certain: bool = True


class StyleIndex:
    """A page's CSS rules, indexed by a tag, class or id that a matching element must have."""

    def __init__(self, sheets: Iterable[str]):
        self._rules = defaultdict(dict)
        rules = (rule for sheet in sheets for rule in _rules(sheet))
        for rule_index, (selector, block, unconditional) in enumerate(rules):
            subject = _COMPOUND_SELECTOR_PATTERN.match(
                re.split(r"[\s>+~]", selector)[-1]
            )[0]
            certain = unconditional and subject == selector
            if names := [
                _normalize_selector_name(name)
                for name in _SIMPLE_SELECTOR_PATTERN.findall(subject)
            ]:
                for declaration in _parse_declarations(
                    block, _compute_specificity(selector), rule_index
                ):
                    self._file(names, declaration._replace(certain=certain))

    def of(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """Return the properties set on an element by style sheets and its ``style`` attribute.

        Style sheets are ignored for ``html`` and ``body``, which pages only hide until a script
        has run.
        """
        declarations = (
            _parse_declarations(attributes["style"], _INLINE_SPECIFICITY, 0)
            if "style" in attributes
            else []
        )
        if self._rules and tag not in ("html", "body"):
            classes = (f".{name}" for name in attributes.get("class", "").split())
            element_names = {tag, f"#{attributes.get('id', '')}", *classes}
            for name in element_names & self._rules.keys():
                declarations += [
                    decl
                    for (names, *_), decl in self._rules[name].items()
                    if names <= element_names
                ]
        style = {}
        for *_, name, value, certain in sorted(declarations):
            if certain or name == "visibility" or style.get(name) == "none":
                style[name] = value
        return style

    def _file(self, names: list[str], declaration: _Declaration) -> None:
        if declaration.certain or declaration.value not in _HIDDEN_VALUES:
            bucket = self._rules[names[-1]]
            key = frozenset(names), declaration.name, declaration.certain
            bucket[key] = max(bucket.get(key, declaration), declaration)


def _rules(sheet: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each relevant selector, its declaration block, and whether the rule is top-level."""
    prelude_stack = []
    for text, brace in re.findall(
        r"([^{}]*+)([{}])", _COMMENT_OR_STRING_PATTERN.sub("", sheet) + "}"
    ):
        if brace == "{":
            prelude_stack.append(text.rpartition(";")[2].strip())
        elif prelude_stack:
            selectors = _ARGUMENTS_PATTERN.sub("", prelude_stack.pop()).split(",")
            if prelude_stack[-1:] != ["@media print"] and _DECLARATION_PATTERN.search(
                text.lower()
            ):
                for selector in selectors:
                    if not _PSEUDO_ELEMENT_PATTERN.search(selector):
                        yield selector.strip(), text, not prelude_stack


def _parse_declarations(
    block: str, specificity: tuple, rule_index: int
) -> list[_Declaration]:
    return [
        _Declaration(bool(important), specificity, (rule_index, position), name, value)
        for position, (name, value, important) in enumerate(
            _DECLARATION_PATTERN.findall(block.lower())
        )
    ]


def _compute_specificity(selector: str) -> tuple[int, int, int]:
    """Return CSS specificity as counts of (ids, classes/attributes/pseudo-classes, tags)."""
    prefixes = re.findall(r"([#.:\[=]?)(?:[\w-]|\\.)++", selector)
    return prefixes.count("#"), sum(map(prefixes.count, ".:[")), prefixes.count("")


def _normalize_selector_name(name: str) -> str:
    return re.sub(r"\\(.)", r"\1", name) if name[0] in ".#" else name.lower()
