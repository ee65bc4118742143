"""Parse HTML into a tree of block elements with text nodes as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

TEXT = "#text"

# HTML element categories: inline, void (no content), raw text (content is not markup) and ignored (not rendered as text).
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset("area base br col embed hr input link meta param track".split())
_RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "noembed",
    "noframes",
)
_IGNORED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Document-level tags add no structure, and pages often omit or repeat them.
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
_HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
# Maps a start tag to the open elements it implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

# Matches a comment, tag or declaration. Each alternative also accepts truncated input, which avoids backtracking.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>=]++|=)*+)>?
      | <[!?/][^>]*+>? | <\Z""",
    re.DOTALL | re.VERBOSE,
)
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_NAME_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*|'[^']*|[^\s"']+)""",
    re.IGNORECASE,
)
_HIDDEN = re.compile(
    r"""(?i)(?:["']|^[^"']*)\shidden(?![\w-])|display\s*:\s*none|aria-hidden\s*=\s*["']?true"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """An element with the words from its class, id and role attributes, or a text node with its link character count."""

    parent: int
    depth: int
    tag: str
    names: frozenset[str] = frozenset()
    text: str = ""
    link_chars: int = 0


class Page:
    """A parsed page with its ``title`` and its ``nodes`` in document order, root first. Accepts any string as input."""

    def __init__(self, html: str) -> None:
        self.title = ""
        self.nodes = [Node(-1, 0, "body")]
        self._open, self._open_tags = [0], Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._unshown = 0
        position = 0
        while match := _MARKUP.search(html, position):
            self._add_text(html[position : match.start()])
            position = match.end()
            tag = (match[2] or "").lower()
            if tag in _INLINE_TAGS:
                self._in_link = (
                    not match[1] and "href" in match[3].lower()
                    if tag == "a"
                    else self._in_link
                )
            elif tag in _RAW_END and not match[1] and not match[3].endswith("/"):
                end_match = _RAW_END[tag].search(html, position)
                if tag == "title" and not self.title:
                    self.title = " ".join(
                        _decode_entities(html[position : end_match.start()]).split()
                    )
                position = end_match.end()
            elif tag and tag not in _DOCUMENT_TAGS and tag not in _RAW_END:
                self._end(tag) if match[1] else self._start(tag, match[3])
        self._add_text(html[position:])
        self._end_text()

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in _IGNORED_TAGS and not self._unshown:
            self._end_text()
            while tag not in _VOID_TAGS and (
                (open_tag := self.nodes[self._open[-1]].tag) == "p"
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._pop()
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and (self._unshown or tag in _IGNORED_TAGS)
        ):
            return
        self._open.append(
            self._add(
                tag,
                names=(
                    _extract_attribute_words(attributes) if attributes else frozenset()
                ),
            )
        )
        self._open_tags[tag] += 1
        self._unshown += tag in _IGNORED_TAGS

    def _end(self, tag: str) -> None:
        if tag not in _IGNORED_TAGS and not self._unshown:
            self._end_text()
        if tag in _HEADING_TAGS and self.nodes[self._open[-1]].tag in _HEADING_TAGS:
            self._pop()
        elif self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        self._unshown -= tag in _IGNORED_TAGS
        # Reset the link state so that an unclosed link does not turn the rest of the page into link text.
        self._in_link &= tag in _IGNORED_TAGS or bool(self._unshown)
        return tag

    def _add(self, tag: str, **fields) -> int:
        self.nodes.append(Node(self._open[-1], len(self._open), tag, **fields))
        return len(self.nodes) - 1

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._unshown:
            self._pieces.append(_decode_entities(raw_text))
            self._link_chars += len(self._pieces[-1].strip()) if self._in_link else 0

    def _end_text(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._add(TEXT, text=text, link_chars=min(self._link_chars, len(text)))
        self._pieces, self._link_chars = [], 0


def _decode_entities(raw_text: str) -> str:
    # Truncate numeric references: eight digits already exceed the Unicode range, and thousands hit Python's int parsing limit.
    return unescape(
        _NUMERIC_CHAR_REF.sub(r"&#\1", raw_text) if "&#" in raw_text else raw_text
    )


def _extract_attribute_words(attributes: str) -> frozenset[str]:
    words = {
        word.lower()
        for value in _NAME_ATTRIBUTE.findall(attributes)
        for word in _NAME_WORD.findall(value)
    }
    return frozenset(words | {"hidden"} if _HIDDEN.search(attributes) else words)
