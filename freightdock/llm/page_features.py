"""Convert a page into a sequence of tokens with features for the main-text model.

No content is filtered here: every visible word is included in a token. ``PRIORS`` holds the prior
weight of each feature, before any fitting on labelled pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

from freightdock.llm.markup import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    PARAGRAPH_TAGS,
    Element,
    Page,
)

# A set of (feature name, value) pairs.
Features = frozenset[tuple[str, float]]

# Keywords in class, id and role attributes: those that indicate an article, those that indicate
# boilerplate, and generic ones that only describe an element's position or contents.
_ARTICLE_WORDS = frozenset("article post entry story".split())
_BOILERPLATE_WORDS = (
    "comment comments commentlist reply replies respond disqus "
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar "
    "masthead footer foot contentinfo copyright sidebar side aside complementary widget related "
    "recommended trending ad ads advert adverts advertisement advertising adsbygoogle banner "
    "sponsor sponsored promo cookie cookies consent gdpr notice disclaimer alert popup modal "
    "dialog newsletter subscribe signup login search share sharing social"
).split()
_FILLER_WORDS = frozenset(
    "area bar block box column container panel section slot wrap wrapper inner outer top bottom "
    "left right site page user reader list item items links posts form".split()
)
_BOILERPLATE_TAGS = "nav aside footer form menu dialog button select label".split()

# Each feature's prior contribution to the logit that a token is part of the main text.
PRIORS = {
    "words": 2.0,
    "words: many": 0.5,
    "words: mostly links": -4.0,
    "words: declared": 0.5,
    "words: outside": -4.5,
    **{f"in {tag}": 0.5 for tag in (*PARAGRAPH_TAGS, "article")},
    **{f"in {tag}": -14.0 for tag in (*_BOILERPLATE_TAGS, "page header")},
    **{f"named {word}": 0.5 for word in _ARTICLE_WORDS},
    **{f"named {word}": -14.0 for word in _BOILERPLATE_WORDS},
    **{f"tag {tag}": 3.0 for tag in (*PARAGRAPH_TAGS, "inline")},
    **{f"tag {tag}": 1.5 for tag in (*LIST_TAGS, "a")},
    **{f"tag {tag}": -0.6 for tag in CONTAINER_TAGS},
    "tag: declared": 4.0,
    "tag: framed": 4.0,
    "tag: outside": -3.0,
    "tag: frame": -9.0,
}

# Maximum number of features that a block inherits from its ancestors, nearest first.
_MAX_ANCESTOR_DEPTH = 64
_MANY_WORDS = 25
# Classes such as ``has-sidebar`` or ``tag-social`` do not describe the element's own role.
_DESCRIPTIVE_NAME = re.compile("(?:has|with|no|tag|category)[-_]")
# Matches the words in ``top-ad2`` or ``cookieBar``, but not letters inside a hash like ``c3ad9f``.
_NAME_PART = re.compile(
    r"(?:(?<![A-Za-z0-9])[a-z]+|[A-Z][a-z]+|[A-Z]+)(?=[0-9]*+(?![a-z]))"
)


class Token(NamedTuple):
    """A tag, or a text block such as a paragraph with its word count and normalised ``text``."""

    features: Features
    words: int = 0
    text: str = ""


class _ElementContext(NamedTuple):
    """Context inherited by an element's contents. ``zone`` is empty if no zone applies."""

    lineage: tuple[tuple[str, float], ...]
    zone: str
    in_link: bool = False
    in_article: bool = False


@dataclass(slots=True)
class _Block:
    """Text since the last block tag. ``holder`` is the innermost element containing every word."""

    texts: list[str] = field(default_factory=list)
    linked_words: int = 0
    holder: Element | None = None
    outermost: Element | None = None

    def add(self, element: Element, text: str, in_link: bool) -> None:
        self.texts.append(text)
        if text and not text.isspace():
            self.holder = self.outermost = self.outermost or element
            self.linked_words += len(text.split()) if in_link else 0

    def pass_tag(self, element: Element) -> None:
        if element.tag == "br":
            self.texts.append(" ")
        if self.outermost and element.depth <= self.outermost.depth:
            self.outermost = element.parent

    def token(self, context: _ElementContext) -> Token:
        words = "".join(self.texts).split()
        flags = {context.zone: bool(context.zone), "many": len(words) >= _MANY_WORDS}
        flags["mostly links"] = 2 * self.linked_words > len(words)
        features = [
            ("words", 1.0),
            *((f"words: {flag}", 1.0) for flag in flags if flags[flag]),
        ]
        return Token(
            frozenset([*features, *context.lineage]), len(words), " ".join(words)
        )


def tokenize_page(page: Page) -> list[Token]:
    """Return a page's tokens in order, with each text block just before the tag that ends it."""
    containers = _find_main_containers(page)
    contexts = _places(page, containers[-1] if containers else None)
    is_frame = set(containers).__contains__
    tokens = []
    block = _Block()
    for element, text in page.events:
        if text is not None:
            block.add(element, text, contexts[element].in_link)
            continue
        if element.tag in BLOCK_TAGS:
            tokens += [block.token(contexts[block.holder])] if block.holder else []
            block = _Block()
        else:
            block.pass_tag(element)
        tokens.append(
            _tag_token(element.tag, contexts[element.parent].zone, is_frame(element))
        )
    return [*tokens, block.token(contexts[block.holder])] if block.holder else tokens


@lru_cache(maxsize=1024)
def _tag_token(tag: str, zone: str, is_frame: bool) -> Token:
    """Build a tag's token. Outside declared content, the tag type is uninformative and omitted."""
    flags = {
        f"tag {tag if tag in BLOCK_TAGS or tag == 'a' else 'inline'}": zone
        != "outside",
        f"tag: {zone}": bool(zone),
        "tag: frame": is_frame and zone != "declared",
    }
    return Token(frozenset((name, 1.0) for name, applies in flags.items() if applies))


def _find_main_containers(page: Page) -> list[Element]:
    """Return the containers that hold most of the words and any headline, outermost first."""
    root = page.elements[0]
    return [
        element
        for element in page.elements
        if (element.tag in CONTAINER_TAGS or element.tag == "td")
        and 2 * element.words > root.words
        and element.has_headline == root.has_headline
    ]


def _find_declared_content(page: Page) -> Element | None:
    """Return the largest visible ``<article>`` with a headline, falling back to ``<main>``."""
    visible = [
        element for element in page.elements if element.is_shown and element.words
    ]
    articles = [
        element
        for element in visible
        if element.tag == "article" and element.has_headline
    ]
    mains = [element for element in visible if element.tag == "main"]
    return max(articles or mains, key=lambda element: element.words, default=None)


def _places(
    page: Page, main_container: Element | None
) -> dict[Element, _ElementContext]:
    root = page.elements[0]
    declared = _find_declared_content(page)
    if declared:
        outer_zone = "outside"
        inner_zones = {declared: "declared"}
    elif main_container and main_container.tag not in ("html", "body"):
        outer_zone = ""
        inner_zones = {main_container: "framed"}
    else:
        outer_zone, inner_zones = "", {}
    contexts = {root: _ElementContext((), outer_zone)}
    for element in page.elements[1:]:
        parent_context = contexts[element.parent]
        holds_most = 2 * element.words > root.words
        features, is_article = _element_features(
            element.tag,
            element.names,
            element.has_heading,
            holds_most,
            parent_context.in_article,
        )
        contexts[element] = _ElementContext(
            (features + parent_context.lineage)[:_MAX_ANCESTOR_DEPTH],
            inner_zones.get(element, parent_context.zone),
            parent_context.in_link or element.tag == "a",
            parent_context.in_article or is_article,
        )
    return contexts


@lru_cache(maxsize=4096)
def _element_features(
    tag: str,
    names: tuple[str, ...],
    has_heading: bool,
    holds_most: bool,
    in_article: bool,
) -> tuple[tuple[tuple[str, float], ...], bool]:
    """Return the features that an element's blocks inherit, and whether it is article-like."""
    if tag in ("html", "body"):
        return (), False
    # Ignore a heading's names, since its id only repeats its text.
    names = () if tag in HEADING_TAGS else names
    is_generic_block = tag in BLOCK_TAGS and tag not in ("article", "section", "main")
    parts = dict(
        _name_parts(
            names, literally=is_generic_block and not has_heading and not holds_most
        )
    )
    features = {f"named {word}": value for word, value in parts.items()}
    features[f"in {'page-wide form' if tag == 'form' and holds_most else tag}"] = 1.0
    if not in_article and (tag == "header" or parts.get("header") == 1):
        features["in page header"] = float(parts.keys().isdisjoint(_ARTICLE_WORDS))
    is_article = tag in ("article", "main") or not parts.keys().isdisjoint(
        _ARTICLE_WORDS
    )
    return tuple(features.items()), is_article


def _name_parts(names: Iterable[str], literally: bool) -> Iterator[tuple[str, float]]:
    """Split class, id and role names into (word, weight) pairs.

    With ``literally``, used for small blocks, every word gets full weight. Otherwise words in
    multi-word names are down-weighted, since the name of a section or an inline element may
    describe a topic or a state, such as ``side-effects``.
    """
    for name in names:
        if not _DESCRIPTIVE_NAME.match(name):
            words = {word.lower() for word in _NAME_PART.findall(name)} - _FILLER_WORDS
            yield from (
                (word, 1.0 if literally else len(words) ** -3) for word in sorted(words)
            )
