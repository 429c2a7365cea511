"""Wrapper induction: infer union-free regular expressions over token streams by alignment.

Streams are aligned sequentially. A tag mismatch makes a part optional or turns a sequence of parts
into a repeated group. Text that varies between streams is data, and text that is constant belongs
to the template. See Crescenzi, Mecca and Merialdo, "RoadRunner" (2001).
"""

import hashlib
import json
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

from certfleet.llm.html_tokens import CLOSE, TEXT

# Maximum parts per element in a wrapper. Hosts over the limit have their parts counted by key.
_MAX_PARTS = 100

# Generic tags that are identified by their contents, since the name alone is not distinctive.
_ANONYMOUS_TAGS = frozenset({"div", "table", "td", "tr"})


class Pattern:
    """A tree node for an element with child ``parts``, or a text slot, with observed statistics.

    ``grouped`` puts a part in the same repeated group as its previous sibling. ``constants`` maps
    the fingerprint of each text shared by all of a slot's pages to its length. ``crowded`` marks a
    wrapper that could not hold all of its host's parts, so its counts may be too low.
    """

    def __init__(self, label: str):
        self.label = label
        self.parts: list[Pattern] = []
        self.optional = self.repeated = self.grouped = self.crowded = False
        self.pages = self.occurrences = self.chars = self.link_chars = 0
        self.constants: dict[str, int] = {}
        self.blocks: list[int] = []
        self._labels: frozenset[str] | None = None

    @property
    def name(self) -> str:
        """The element's tag name, without the label's dot-separated suffix."""
        return self.label.partition(".")[0]

    def walk(self) -> Iterator["Pattern"]:
        """Yield this pattern and all its descendants in document order."""
        yield self
        for part in self.parts:
            yield from part.walk()

    def inner_labels(self) -> frozenset[str]:
        """Return the labels of descendant elements, excluding this element's own label."""
        if self._labels is None:
            self._labels = frozenset(node.label for node in self.walk()) - {
                TEXT,
                self.label,
            }
        return self._labels

    def expression(self) -> str:
        """Render the pattern as a string, such as ``<ul>(<li>#text</>)+</>``."""
        if self.label == TEXT:
            return TEXT
        groups: list[list[Pattern]] = []
        for part in self.parts:
            if part.grouped and groups:
                groups[-1].append(part)
            else:
                groups.append([part])
        return f"<{self.label}>{''.join(map(_group_expression, groups))}</>"

    def observe(self, num_pages: int, constants: dict[str, int]) -> None:
        """Add to the page count and keep only the constants shared with the new pages."""
        shared_keys = (
            self.constants.keys() & constants.keys() if self.pages else constants
        )
        self.constants = {key: constants[key] for key in sorted(shared_keys)}
        self.pages += num_pages

    def absorb(self, other: "Pattern") -> "Pattern":
        """Merge ``other`` into this pattern so it matches both. ``other`` must not be reused."""
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.crowded |= other.crowded
        self.observe(other.pages, other.constants)
        self.occurrences += other.occurrences
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.blocks += other.blocks

        cursor, group = 0, []
        for part in other.parts:
            group = group if part.grouped else []
            cursor = self.align(part, cursor, unmatched_is_optional=True)
            group.append(self.parts[cursor - 1])
            if len(group) > 1:
                indices = [self.parts.index(member) for member in group[-2:]]
                self._repeat(min(indices), max(indices) + 1)
        for unmatched in self.parts[cursor:]:
            unmatched.optional = True
        return self

    def align(self, part: "Pattern", cursor: int, unmatched_is_optional: bool) -> int:
        """Align and merge a stream's part at ``cursor``, and return the cursor after it.

        A match ahead of the cursor makes the skipped parts optional. A match behind it closes a
        repeated group. An unmatched part is inserted.
        """
        self._labels = None
        match_idx = self.find(part, cursor)
        if match_idx is None:
            part.optional |= unmatched_is_optional
            part.grouped = cursor < len(self.parts) and self.parts[cursor].grouped
            self.parts.insert(cursor, part)
            return cursor + 1
        for skipped in self.parts[cursor:match_idx]:
            skipped.optional = True
        if match_idx < cursor:
            self._repeat(match_idx, cursor)
        self.parts[match_idx].absorb(part)
        return match_idx + 1

    def find(self, part: "Pattern", cursor: int) -> int | None:
        """Return the index of the nearest matching part, searching ahead of the cursor first."""
        for i in chain(range(cursor, len(self.parts)), reversed(range(cursor))):
            if self.parts[i].label == part.label and _is_same_element(
                self.parts[i], part
            ):
                return i
        return None

    def prune(self) -> "Pattern":
        """Drop the least frequent parts of elements over the limit, setting ``crowded`` if any."""
        for element in self.walk():
            if len(element.parts) > _MAX_PARTS:
                most_common = set(
                    sorted(element.parts, key=lambda part: -part.pages)[:_MAX_PARTS]
                )
                element.parts = [part for part in element.parts if part in most_common]
                self.crowded = True
            element._labels = None
        return self

    def blank(self) -> "Pattern":
        """Return a copy with the same structure and no observed statistics."""
        copy = Pattern(self.label)
        copy.optional, copy.repeated, copy.grouped = (
            self.optional,
            self.repeated,
            self.grouped,
        )
        copy.parts = [part.blank() for part in self.parts]
        return copy

    def _repeat(self, start: int, stop: int) -> None:
        self.parts[start].repeated |= stop - start == 1
        for part in self.parts[start + 1 : stop]:
            part.grouped = True


def pattern_of(tokens: Sequence[str]) -> Pattern:
    """Build a page's pattern by self-alignment. Each slot lists its block indices in ``blocks``."""
    root = Pattern("body")
    root.occurrences = 1
    stack, cursors, block_idx = [root], [0], 0
    for token in tokens:
        if token != CLOSE:
            stack.append(Pattern(token))
            stack[-1].occurrences = 1
            cursors.append(0)
        if token == TEXT:
            stack[-1].blocks.append(block_idx)
            block_idx += 1
        if token in (TEXT, CLOSE):
            child, _ = stack.pop(), cursors.pop()
            cursors[-1] = stack[-1].align(
                child, cursors[-1], unmatched_is_optional=False
            )
    return root


def part_keys(pattern: Pattern, wrapper: Pattern | None, path: str) -> Iterator[str]:
    """Yield a hash of the path to each node in ``pattern.walk()``, rooted at ``path``.

    Anonymous elements are keyed by their index in the wrapper, or by their tag names if unmatched.
    """
    key = hashlib.blake2b(path.encode(), digest_size=16).hexdigest()
    yield key
    cursor, segment_counts = 0, Counter()
    for part in pattern.parts:
        index = wrapper.find(part, cursor) if wrapper else None
        match, cursor = (
            (None, cursor) if index is None else (wrapper.parts[index], index + 1)
        )
        segment = part.label
        if segment in _ANONYMOUS_TAGS:
            segment += (
                f" {index if match else sorted({node.name for node in part.walk()})}"
            )
        segment_counts[segment] += 1
        yield from part_keys(part, match, f"{key} {segment_counts[segment]} {segment}")


def fingerprint(text: str) -> str:
    """Return a short fingerprint of a block's text, built from its CRC-32 and length."""
    return f"{zlib.crc32(text.encode()):x}-{len(text)}"


def to_json(pattern: Pattern) -> str:
    """Serialize a pattern to JSON, omitting empty fields."""

    def to_dict(part: Pattern) -> dict:
        return {
            key: value
            for key, value in vars(part).items()
            if value and key != "_labels"
        }

    return json.dumps(pattern, default=to_dict, separators=(",", ":"))


def from_json(text: str) -> Pattern:
    """Deserialize a pattern written by ``to_json``."""

    def from_dict(fields: dict) -> Pattern:
        pattern = Pattern(fields["label"])
        vars(pattern).update(
            fields, parts=[from_dict(part) for part in fields.get("parts", ())]
        )
        return pattern

    return from_dict(json.loads(text))


def _is_same_element(left: Pattern, right: Pattern) -> bool:
    """Check whether two patterns with the same label represent the same element."""
    if left.label not in _ANONYMOUS_TAGS:
        return True
    left_labels = left.inner_labels()
    right_labels = right.inner_labels()
    return left_labels == right_labels or 2 * len(left_labels & right_labels) > len(
        left_labels | right_labels
    )


def _group_expression(group: list[Pattern]) -> str:
    if len(group) > 1:
        members = (
            f"({part.expression()}){'*' if part.repeated else '?'}" for part in group
        )
        return f"({''.join(members)})+"
    part = group[0]
    quantifier = (
        ("*" if part.optional else "+")
        if part.repeated
        else "?" if part.optional else ""
    )
    return f"({part.expression()}){quantifier}" if quantifier else part.expression()
