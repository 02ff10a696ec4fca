"""Tokenize HTML into a well-nested stream of block elements and text blocks, tolerating malformed markup."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Elements nested deeper than this only act as text block separators.
MAX_DEPTH = 64

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)>?
    | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_BREAK_TAGS = frozenset("body br head hr html tbody tfoot thead".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tag names and class, id or role keywords that mark boilerplate around the article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog footer form gdpr header login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)


class TextBlock(NamedTuple):
    """A run of text between block boundaries, with the number of its characters that are inside links."""

    text: str
    link_chars: int


def tokenize(html: str) -> list[str | TextBlock | None]:
    """Return a label for each block element's start, None for its end, and the visible text blocks in between.

    A label is the tag followed by the words of its class, id and role, joined by dots. Character references are
    decoded, and whitespace within a block is collapsed. Scripts, styles, controls and hidden elements are skipped.
    """
    tokenizer, position = _PageTokenizer(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            tokenizer.add_text(html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attr_text = match.groups()
        if closing_slash:
            tokenizer.end(tag.lower())
        elif tag:
            tokenizer.start(tag.lower(), attr_text)
    tokenizer.add_text(html[position:])
    tokenizer.close_from(0)
    tokenizer.end_block()
    return tokenizer.tokens


def iter_start_tags(html: str, *tags: str) -> Iterator[tuple[str, dict[str, str]]]:
    """Yield each start tag in ``tags`` with its attributes. A title's content is exposed as the ``text`` attribute."""
    for match in _MARKUP.finditer(html):
        raw_text_tag, closing_slash, tag, attr_text = match.groups()
        tag = (raw_text_tag or tag or "").lower()
        if tag in tags and not closing_slash:
            yield tag, (
                {"text": decode(match[0].partition(">")[2].rpartition("<")[0])}
                if raw_text_tag
                else _parse_attributes(attr_text)
            )


def decode(text: str) -> str:
    """Decode the HTML character references in ``text``."""
    if (
        "&#" in text
    ):  # Truncate long numeric references: Python rejects integer strings with thousands of digits.
        text = _NUMERIC_CHAR_REF.sub(r"&#\1", text)
    return unescape(text)


def _parse_attributes(text: str) -> dict[str, str]:
    matches = _ATTRIBUTE.findall(text)
    return {
        name.lower(): decode(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in reversed(matches)
    }


class _PageTokenizer:
    """Accumulates a page's tokens, inserting missing end tags and ignoring unmatched ones."""

    def __init__(self):
        self.tokens = []
        self._open = []
        self._unread_from = (
            None  # Index in _open of the outermost element whose content is skipped.
        )
        self._text = []
        self._link_chars = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if self._unread_from is None:
            self._text.append(decode(text))
            if self._in_link:
                self._link_chars += len(self._text[-1].strip())

    def start(self, tag: str, attr_text: str) -> None:
        if tag in _BLOCK_TAGS:
            while self._open and (
                self._open[-1] == "p"
                or self._open[-1] in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.close_from(len(self._open) - 1)
        is_empty = (
            tag in _VOID_TAGS
            or tag in _BREAK_TAGS
            or (attr_text.endswith("/") and tag not in _BLOCK_TAGS)
        )
        can_open = not is_empty and len(self._open) < MAX_DEPTH
        if self._unread_from is not None:
            self._open += [tag] * can_open
            return
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self.end_block()
        names, is_hidden = self._describe(tag, attr_text)
        if can_open and is_hidden:
            self._unread_from = len(self._open)
            self._open.append(tag)
        elif can_open and tag in _BLOCK_TAGS:
            self._open.append(tag)
            self.tokens.append(".".join([tag, *names]))
        elif tag == "a":
            self._in_link = "href" in attr_text.lower()

    def end(self, tag: str) -> None:
        if tag in self._open:
            self.close_from(len(self._open) - 1 - self._open[::-1].index(tag))
        elif tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self.end_block()
        if tag == "a" or tag in ("li", "nav", "p", "td"):
            self._in_link = False

    def close_from(self, depth: int) -> None:
        """Close all open elements at this depth or deeper."""
        visible_depth = (
            len(self._open) if self._unread_from is None else self._unread_from
        )
        if depth < visible_depth:
            self.end_block()
            self.tokens += [None] * (visible_depth - depth)
        if depth <= visible_depth:
            self._unread_from = None
        del self._open[depth:]

    def end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.tokens.append(TextBlock(text, min(self._link_chars, len(text))))
            self._text, self._link_chars = [], 0

    def _describe(self, tag: str, attr_text: str) -> tuple[list[str], bool]:
        """Return the words in an element's class, id and role, and whether its content should be skipped."""
        if not attr_text:
            return [], tag in _SKIPPED_TAGS
        attributes = _parse_attributes(attr_text)
        label_attrs = (
            ("class", "role") if tag in HEADINGS else ("class", "id", "role")
        )  # A heading's id repeats its text.
        names = sorted(
            {
                part.lower()
                for attr in label_attrs
                for part in _NAME_PART.findall(attributes.get(attr, ""))
            }
        )
        is_hidden = (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or _HIDING_STYLE.search(attributes.get("style", ""))
        )
        is_inline_boilerplate = (
            tag not in _BLOCK_TAGS
            and not BOILERPLATE_NAMES.isdisjoint(names)
            and "pre" not in self._open
        )
        return names, bool(is_hidden or is_inline_boilerplate)
