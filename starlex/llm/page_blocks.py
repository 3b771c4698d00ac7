"""Extract the text blocks from a web page, each with the hash of its enclosing element subtree.

Malformed HTML never raises: end tags are implied or ignored much as they are in a browser. Elements that the
markup identifies as boilerplate are dropped, as is everything outside the main content if the page marks it.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from html import unescape

# Block-level elements, which delimit text blocks, and void elements, which never have content.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Boilerplate is identified by its tag, or by a keyword in its class, id or ARIA role.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies dialog footer masthead menu menubar modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar".split()
)

# Class names with one of these prefixes describe the content or its layout, as in ``has-sidebar``, and are ignored.
MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Every alternative can match through to the end of the input, which avoids backtracking on unterminated markup.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
    |(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
    |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?
    |[!?/][^>]*>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Page zones. An article inside boilerplate is treated as a comment or teaser, unless the page has no other content.
_FURNITURE, _ENCLOSED_ARTICLE, _BODY, _MAIN, _ARTICLE = range(5)


class _Element:
    def __init__(self, tag: str, zone: int, block: _Element | None):
        self.tag, self.zone, self.block = tag, zone, block or self
        self.content = None if block else hashlib.blake2b(tag.encode(), digest_size=8)


class ParsedPage:
    """A page's content blocks: ``texts`` in document order, and ``subtrees``, their innermost block elements' hashes.

    A hash covers the element's tag, text and child elements, but not attributes or inline markup.
    ``marked`` is True if the page identifies its content with an ``article`` or ``main`` element.
    """

    def __init__(self, html: str):
        self._open = [_Element("", _BODY, None)]
        self._open_tags = Counter()
        self._pending: list[str] = []
        self._blocks: list[tuple[_Element, str]] = []
        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if position < match.start():
                self._add_text(html[position : match.start()])
            position = match.end()
            _, closing_slash, tag, attributes = match.groups()
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[position:])
        while self._open:
            self._close()

        chars_by_zone = Counter()
        for element, text in self._blocks:
            chars_by_zone[element.zone] += len(text)
        content_zones = (
            {_MAIN, _ARTICLE}
            if chars_by_zone[_MAIN] > chars_by_zone[_ARTICLE]
            else {max(chars_by_zone, default=_BODY)}
        )
        content_blocks = [
            block for block in self._blocks if block[0].zone in content_zones
        ]
        self.marked = _BODY not in content_zones
        self.texts = [text for _, text in content_blocks]
        self.subtrees = [
            int.from_bytes(element.content.digest(), "little", signed=True)
            for element, _ in content_blocks
        ]

    def _add_text(self, text: str) -> None:
        if self._open[-1].zone != _FURNITURE:
            self._pending.append(_unescape_html(text) if "&" in text else text)

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_block()
            while (
                open_block_tag := self._open[-1].block.tag
            ) == "p" or open_block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        if (
            tag in VOID_TAGS
            or (not is_block and attributes.endswith(('"/', "'/", " /")))
            or attributes == "/"
        ):
            self._add_text(" " if tag == "br" else "")
            return
        parent = self._open[-1]
        self._open.append(
            _Element(
                tag,
                _classify_zone(tag, attributes, parent.zone),
                None if is_block else parent.block,
            )
        )
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            while self._close() != tag:
                pass

    def _close(self) -> str:
        if self._open[-1].content:
            self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.content and self._open and element.zone != _FURNITURE:
            self._open[-1].block.content.update(element.content.digest())
        return element.tag

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            block = self._open[-1].block
            block.content.update(b"\n" + text.encode())
            self._blocks.append((block, text))
        self._pending.clear()


def _unescape_html(text: str) -> str:
    """Decode HTML character references. Overlong numeric references are truncated, since ``int`` may reject them."""
    return unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )


def _classify_zone(tag: str, attributes: str, parent_zone: int) -> int:
    """Return the zone of an element's content, given its tag, its attributes and its parent's zone."""
    keywords = {tag} & {"header"}
    for name, value in (
        _ATTRIBUTE_PATTERN.findall(attributes)
        if attributes and tag not in ("html", "body")
        else ()
    ):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            return _FURNITURE
        if name == "role" and value in ("main", "article"):
            tag = value
        if name in ("class", "role") or (
            name == "id" and tag not in ("a", "h1", "h2", "h3", "h4", "h5", "h6")
        ):
            word_lists = (
                [word.lower() for word in _WORD_PATTERN.findall(token)]
                for token in value.split()
            )
            keywords.update(
                *(
                    words
                    for words in word_lists
                    if words and words[0] not in MODIFIER_KEYWORDS
                )
            )
    if tag == "main":
        return max(parent_zone, _MAIN)
    if tag == "article":
        return (
            _ARTICLE
            if parent_zone >= _BODY and not keywords & BOILERPLATE_KEYWORDS
            else _ENCLOSED_ARTICLE
        )
    if (
        tag in BOILERPLATE_TAGS
        or keywords & BOILERPLATE_KEYWORDS
        or ("header" in keywords and parent_zone == _BODY)
    ):
        return _FURNITURE
    return parent_zone
