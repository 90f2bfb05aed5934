"""Cut a web page into blocks of text, each with hints about its place in the page."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

_TAG = re.compile(r"""<(?:(!--)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>?|[!?/][^>]*>?)""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")

# Elements by what they mean for text extraction.
_UNREAD = frozenset("script style title textarea noscript iframe template svg".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp
    small span strike strong sub sup time tt u var wbr""".split())
_LEAF = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th blockquote pre figcaption".split())
_CONTENT_TAGS = frozenset("article main".split())
_OTHER_TAGS = frozenset("nav footer aside button select menu dialog head".split())

# Words in class, id and role that name what an element holds.
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_OTHER_TEXTS = frozenset("""ad ads advert advertisement advertising adverts comment comments disqus promo promoted
    promotion recommended related respond sponsor sponsored""".split())
_PAGE_PARTS = frozenset("""banner breadcrumb breadcrumbs consent cookie cookies footer form login menu nav navbar navigation
    newsletter notice notices notification pager pagination popup share sharing sidebar signup social subscribe
    toolbar widget""".split())
# With one of these, a name tells the state of a page ("has-sidebar", "ad-free"), not what the element holds.
_STATES = frozenset("has no with without open closed free".split())

# Hints: how an element is named.  Page parts and forms may also wrap a whole page.
CONTENT, UNNAMED, PAGE_PART, OTHER_TEXT, OTHER_ELEMENT = 1, 0, -1, -2, -3


class Block(NamedTuple):
    text: str
    node: tuple[int, int]  # the container it stands in, and its own hint
    parent: int  # what the container stands in
    hint: int  # CONTENT to OTHER_ELEMENT
    linked: int  # characters inside links


class _Element(NamedTuple):
    name: str
    number: int
    hint: int


def _names(attributes: str) -> set[str]:
    """The words in class, id and role, without names that tell a state."""
    names = [set(_WORD.findall(name)) for value in _NAMES.findall(attributes) for name in value.lower().split()]
    return {word for words in names if not words & _STATES for word in words}


def _hint(name: str, attributes: str, above: int) -> int:
    """What an element says about its contents.

    Boilerplate stays boilerplate further down, but an article or main element
    inside a page part or a form shows that this only wraps the page.
    """
    if above == OTHER_ELEMENT or name in _OTHER_TAGS or name == "header" and above <= UNNAMED:
        return OTHER_ELEMENT
    named = _names(attributes) if attributes and name not in ("html", "body") else set()
    if above == OTHER_TEXT or named & _OTHER_TEXTS:
        return OTHER_TEXT
    if name in _CONTENT_TAGS:
        return CONTENT
    if above == PAGE_PART or name == "form" or named & _PAGE_PARTS or "header" in named and above <= UNNAMED:
        return PAGE_PART
    return CONTENT if named & _CONTENT_NAMES else above


def blocks(html: str) -> list[Block]:
    """All blocks of text in page order, with character references decoded and white space joined."""
    found: list[Block] = []
    stack = [_Element("", 0, 0)]
    pieces: list[str] = []
    numbers = linked = links = at = 0
    lower = None

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split()) if pieces else ""
        if text:
            place = next(i for i in range(len(stack) - 1, -1, -1)
                         if stack[i].name not in _INLINE and stack[i].name not in _LEAF)
            hint = stack[-1].hint
            found.append(Block(text, (stack[place].number, hint), stack[max(place - 1, 0)].number, hint, linked))
        pieces.clear()
        linked = 0

    while True:
        tag = _TAG.search(html, at)
        if tag is None or tag.start() > at:
            piece = html[at:tag.start() if tag else len(html)]
            pieces.append(piece)
            linked += len(piece) if links else 0
        if tag is None:
            break
        at = tag.end()
        if tag[1]:
            end = html.find("-->", at)
            at = len(html) if end < 0 else end + 3
            continue
        if not tag[3]:
            continue
        name = tag[3].lower()
        if name not in _INLINE:
            close()
        elif name == "br":
            pieces.append(" ")
        if name == "a":
            links = 0 if tag[2] else 1
        if tag[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].name == name:
                    del stack[i:]
                    break
                if name in _INLINE and stack[i].name not in _INLINE:
                    break
            continue
        if name in _UNREAD:
            lower = lower or html.lower()
            end = lower.find(f"</{name}", at) if len(lower) == len(html) else html.find(f"</{tag[3]}", at)
            at = len(html) if end < 0 else end
            continue
        if name in _VOID:
            continue
        if name not in _INLINE:  # a new block ends open inline elements and paragraphs
            while stack[-1].name in _INLINE or stack[-1].name == "p" or stack[-1].name == name == "li":
                stack.pop()
        numbers += 1
        stack.append(_Element(name, numbers, _hint(name, tag[4], stack[-1].hint)))
    close()
    return found
