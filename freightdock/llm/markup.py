"""A lenient HTML parser that returns a page's elements and its sequence of tag and text events."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML tags grouped by structural role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p blockquote pre figcaption caption summary".split()
)
LIST_TAGS = frozenset(
    "ul ol li dl dt dd table thead tbody tfoot tr td th figure hr".split()
)
CONTAINER_TAGS = frozenset(
    "html body main article section div center header footer nav aside form fieldset address "
    "details dialog menu hgroup".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | LIST_TAGS | CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr head".split()
)
_SIBLING_CLOSED_TAGS = frozenset("li dt dd td th".split())
# Elements whose text browsers do not render.
_UNRENDERED_TAGS = frozenset("noscript template svg canvas object audio video".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with statistics on its visible subtree. ``names`` holds its classes, role and id."""

    tag: str
    names: tuple[str, ...] = ()
    parent: Element | None = None
    depth: int = 0
    nearest_block: str = ""
    is_shown: bool = True
    words: int = 0
    has_heading: bool = False
    has_headline: bool = False


class Page(NamedTuple):
    """All ``elements``, parents first, and visible ``events``: (element, text), or (element, None) for tags."""

    elements: list[Element]
    events: list[tuple[Element, str | None]]


def parse(html: str) -> Page:
    """Parse HTML on a best-effort basis. Scripts, styles and other hidden text emit no events."""
    current = Element("")
    elements, events, open_counts, position = [current], [], Counter(), 0

    def close_tag(tag: str) -> None:
        nonlocal current
        target_count = open_counts[tag] - 1
        while 0 <= target_count < open_counts[tag]:
            open_counts[current.tag] -= 1
            events.append((current, None))
            current = current.parent

    def add_text(end: int) -> None:
        if end > position:
            events.append((current, text := unescape(html[position:end])))
            current.words += len(text.split())

    for match in _MARKUP.finditer(html):
        add_text(match.start())
        position, tag = match.end(), (match[3] or "").lower()
        if match[2] and tag != "br":
            close_tag(tag)
        elif tag:
            block = current.nearest_block
            if tag in BLOCK_TAGS and (
                block == "p" or {tag, block} <= _SIBLING_CLOSED_TAGS
            ):
                close_tag(block)
            elements.append(element := _create_child_element(current, tag, match[4]))
            events.append((element, None))
            if (
                tag not in _VOID_TAGS
                and not match[4].endswith(('"/', "'/", " /"))
                and match[4] != "/"
            ):
                current = element
                open_counts[tag] += 1
    add_text(len(html))

    for element in reversed(elements[1:]):
        if element.is_shown:
            element.parent.words += element.words
            element.parent.has_heading |= element.has_heading
            element.parent.has_headline |= element.has_headline
    return Page(elements, [event for event in events if event[0].is_shown])


def _create_child_element(parent: Element, tag: str, attributes: str) -> Element:
    names, is_hidden = _read_attributes(attributes)
    # Pages often hide their body until a script has run.
    is_hidden = tag in _UNRENDERED_TAGS or (is_hidden and tag not in ("html", "body"))
    return Element(
        tag,
        names,
        parent,
        depth=parent.depth + 1,
        nearest_block=tag if tag in BLOCK_TAGS else parent.nearest_block,
        is_shown=parent.is_shown and not is_hidden,
        has_heading=tag in HEADING_TAGS,
        has_headline=tag == "h1",
    )


@lru_cache(maxsize=1024)
def _read_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    values = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(key, "") for key in ("class", "role", "id")).split()
    return tuple(names), "hidden" in values or bool(
        _INVISIBLE.search(values.get("style", ""))
    )
