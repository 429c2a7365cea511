"""Tokenize possibly malformed HTML into a well-nested stream of block elements and text."""

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

TEXT, CLOSE = "#text", "/"

_RAW_TEXT = "|".join(
    rf"<{name}(?![^\s/>]).*?(?:</{name}(?![^\s/>])[^>]*>?|\Z)"
    for name in ("script", "style", "textarea", "title")
)
_MARKUP = re.compile(
    rf"""(<!--(?:-?>|.*?(?:-->|\Z))|{_RAW_TEXT}|<[!?][^>]*>?"""
    r"""|</?[a-z](?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*>?)""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_TAG_NAME = re.compile(r"<(/?)([A-Za-z][^\s/>]*)")
_ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_SERIAL_NUMBER = re.compile(r"[-_]\d+\b")
_OVERLONG_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")

# HTML tags grouped by their effect on text layout. All other tags are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre search section summary table td th tr ul".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_IGNORED_TAGS = _VOID_TAGS | {
    "body",
    "head",
    "html",
    "script",
    "style",
    "textarea",
    "title",
}

# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys((*_HEADINGS, "p"), _HEADINGS),
}

# More deeply nested text is preserved but flattened to this depth.
_MAX_DEPTH = 60
_MAX_CACHED_TAG_LENGTH = 500


class Page(NamedTuple):
    """A page tokenized into element labels, ``CLOSE`` and ``TEXT``, with one block per ``TEXT``."""

    tokens: tuple[str, ...]
    blocks: list[str]
    link_chars: list[int]


class _Tag(NamedTuple):
    name: str
    closing: bool
    label: str
    hidden: bool


class Tokenizer:
    """HTML tokenizer that caches parsed tags across pages."""

    def __init__(self):
        self._tag_of = lru_cache(1 << 14)(_parse_tag)

    def read(self, source: str) -> Page:
        """Return the visible text blocks and their enclosing elements. Any string is accepted."""
        builder = _PageBuilder()
        parts = _MARKUP.split(source.removeprefix("\N{BYTE ORDER MARK}"))
        builder.add_text(parts[0])
        for markup, text in zip(parts[1::2], parts[2::2]):
            parse_tag = (
                self._tag_of if len(markup) <= _MAX_CACHED_TAG_LENGTH else _parse_tag
            )
            if tag := parse_tag(markup):
                builder.add_tag(tag)
            if text:
                builder.add_text(text)
        return builder.finish()


class _PageBuilder:
    """Build a ``Page``, emitting elements only once they contain text so empty ones are omitted."""

    def __init__(self):
        self._tokens = []
        self._blocks = []
        self._link_chars = []
        self._open: list[_Tag] = []
        self._open_names: Counter = Counter()
        self._pieces: list[str] = []
        self._written = self._hidden = self._linked = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if self._hidden:
            return
        if "&#" in text:
            text = _OVERLONG_CHAR_REF.sub(r"&#\1", text)
        self._pieces.append(html.unescape(text))
        if self._in_link:
            self._linked += len(self._pieces[-1].strip())

    def add_tag(self, tag: _Tag) -> None:
        name, is_block = tag.name, tag.name in _BLOCK_TAGS
        if name == "a":
            self._in_link = not tag.closing
        elif (is_block or name in _BREAK_TAGS) and self._pieces and not self._hidden:
            self._end_block()
        if tag.closing:
            while self._open_names[name] and self._close() != name:
                pass
            return
        while (
            is_block
            and self._open
            and self._open[-1].name in ("p", *_IMPLIED_END_TAGS.get(name, ()))
        ):
            self._close()
        if is_block or tag.hidden or self._open_names[name]:
            self._open.append(tag)
            self._open_names[name] += 1
            self._hidden += tag.hidden

    def finish(self) -> Page:
        self._end_block()
        return Page(
            (*self._tokens, *[CLOSE] * self._written), self._blocks, self._link_chars
        )

    def _close(self) -> str:
        if self._open[-1].name in _BLOCK_TAGS:
            self._in_link = False
            if self._pieces:
                self._end_block()
        tag = self._open.pop()
        self._open_names[tag.name] -= 1
        self._hidden -= tag.hidden
        if self._written > len(self._open):
            self._written -= 1
            self._tokens.append(CLOSE)
        return tag.name

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            pending_tags = self._open[self._written : _MAX_DEPTH]
            self._tokens += [*(tag.label for tag in pending_tags), TEXT]
            self._written += len(pending_tags)
            self._blocks.append(text)
            self._link_chars.append(min(self._linked, len(text)))
        self._pieces, self._linked = [], 0


def _parse_tag(markup: str) -> _Tag | None:
    """Parse a tag, labeling it by name, id, class, role and itemprop without numeric suffixes."""
    name_match = _TAG_NAME.match(markup)
    if not name_match or (name := name_match[2].lower()) in _IGNORED_TAGS:
        return None
    if markup.endswith("/>") and name not in _BLOCK_TAGS | _BREAK_TAGS | {"a"}:
        return None
    attribute_matches = _ATTRIBUTE.findall(markup[name_match.end() :])
    attributes = {
        key.lower(): "".join(value_groups) for key, *value_groups in attribute_matches
    }
    is_hidden = (
        name in _NON_CONTENT_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "").lower()))
    )
    identifiers = " ".join(
        attributes.get(key, "") for key in ("id", "class", "role", "itemprop")
    )
    label = ".".join([name, *_SERIAL_NUMBER.sub("", identifiers).split()])
    return _Tag(name, bool(name_match[1]), label, is_hidden and name not in _BREAK_TAGS)
