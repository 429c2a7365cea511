"""Select the wrapper slots that contain the article text.

The article is the region whose prose varies most across a host's pages. Scores use statistics from
all pages of the host, so a short article is found even next to a long notice. Tag names, classes,
ids and roles provide additional signals.
"""

import re
from collections.abc import Container, Iterator

from certfleet.llm.html_tokens import TEXT
from certfleet.llm.wrappers import Pattern

# Tag names, roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination toolbar topbar "
    "banner header masthead "
    "contentinfo copyright foot footer legal "
    "aside complementary popular recommended related share sharing side sidebar social tags "
    "trending widget widgets "
    "alert consent cookie cookies dialog gdpr modal notice overlay popup "
    "ad ads advert advertisement advertising adverts promo sponsor sponsored "
    "form login newsletter search signup subscribe "
    "comment commentlist comments discussion replies reply respond".split()
)

# Keywords that indicate article content, mapped to their score multipliers.
_ARTICLE_KEYWORD_WEIGHTS = {
    "article": 5,
    "main": 5,
    "content": 2,
    "entry": 2,
    "post": 2,
    "story": 2,
}

_HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6", "hgroup"})
_PROSE_TAGS = _HEADINGS | {
    TEXT,
    "blockquote",
    "dd",
    "dl",
    "dt",
    "li",
    "ol",
    "p",
    "pre",
    "ul",
}
_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")

# Classes that describe a page's layout or topic, such as "has-sidebar" or "tag-social".
_MODIFIER_CLASS_PATTERN = re.compile(r"\.(?:category|has|no|tag|with)[-_][^.]*")

# With fewer pages than this, identical text may be a coincidence.
_MIN_PAGES_FOR_CONSTANT = 4
_CONSTANT_TEXT_WEIGHT = 0.1
_HEADLINE_BOOST = 3


def find_article_slots(page: Pattern) -> list[tuple[Pattern, dict[str, int]]]:
    """Return the article slots in a page's pattern, each paired with its template texts.

    The pattern is expected to carry counts aggregated over the whole host.
    """
    candidate_paths = list(
        _iter_candidate_containers([page], _weighted_prose_length(page))
    )
    path = max(reversed(candidate_paths), key=_score_container)
    if not _score_container(path):
        return []
    best_container = path[-1]
    tag_names = [element.name for element in path]
    if "article" in tag_names:
        path = path[: len(tag_names) - tag_names[::-1].index("article")]
    while (
        len(path) > 2
        and not _is_complete_article(path[-1])
        and _is_section_of_parent(path[-2], path[-1])
    ):
        path = path[:-1]

    slots = list(_iter_text_slots(path[-1], best_container))
    if not _is_complete_article(path[-1]):
        slots += _find_preceding_headline(path)
    return list(zip(slots, _find_template_texts(slots, path[-1])))


def _find_template_texts(
    slots: list[Pattern], container: Pattern
) -> list[dict[str, int]]:
    """Return each slot's constant texts, if the slot occurs on most pages with the container.

    Rarer slots are treated as article content. If constant texts make up at least half of the
    average article, the pages are considered duplicates and no text is treated as template.
    """
    min_pages = max(_MIN_PAGES_FOR_CONSTANT, container.pages // 2 + 1)
    template_texts = [
        slot.constants if slot.pages >= min_pages else {} for slot in slots
    ]
    template_chars = sum(sum(texts.values()) for texts in template_texts)
    avg_article_chars = sum(slot.chars / slot.pages for slot in slots)
    return (
        template_texts
        if 2 * template_chars < avg_article_chars
        else [{} for _ in slots]
    )


def _iter_candidate_containers(
    path: list[Pattern], page_prose_length: float
) -> Iterator[list[Pattern]]:
    """Yield the path to each candidate article container, skipping boilerplate."""
    if path[-1].name not in _PROSE_TAGS:
        yield path
    for child in path[-1].parts:
        if not _is_boilerplate(child) or _is_page_container(child, page_prose_length):
            yield from _iter_candidate_containers([*path, child], page_prose_length)


def _is_page_container(element: Pattern, page_prose_length: float) -> bool:
    """Return whether an element encloses the article, even if its label suggests boilerplate."""
    is_candidate = element.name == "form" or (
        _contains_tag(element, "h1") and element.name != "header"
    )
    return _contains_tag(element, "main") or (
        is_candidate and 2 * _weighted_prose_length(element) > page_prose_length
    )


def _score_container(path: list[Pattern]) -> float:
    """Score a container by prose length per occurrence, so many short comments do not add up."""
    element, prose_length = path[-1], 0.0
    for child in element.parts:
        if _is_boilerplate(child):
            continue
        if all(node.name in _PROSE_TAGS for node in child.walk()):
            prose_length += _weighted_prose_length(child)
        elif [node.label for node in child.parts] == [TEXT]:
            prose_length += _weighted_prose_length(child) * (
                1 if _is_repeated(child, element) else 0.5
            )
    weight = max(
        _ARTICLE_KEYWORD_WEIGHTS.get(word, 1) for node in path for word in _words(node)
    )
    if any(child.name == "h1" and _has_variable_text(child) for child in element.parts):
        weight *= _HEADLINE_BOOST
    return weight * prose_length / element.occurrences


def _is_complete_article(element: Pattern) -> bool:
    return element.name == "article" or (
        _contains_tag(element, "h1") and element.name != "section"
    )


def _is_section_of_parent(parent: Pattern, element: Pattern) -> bool:
    """Return whether an element is only one section of a longer text in its parent."""
    prose_parts = [
        child
        for child in parent.parts
        if child.name in ("h2", "p") and not _is_boilerplate(child)
    ]
    sections = [
        child for child in parent.parts if child.name == element.name == "section"
    ]
    return (
        _is_repeated(element, parent)
        or len(sections) > 1
        or any(map(_has_variable_text, prose_parts))
    )


def _is_repeated(child: Pattern, parent: Pattern) -> bool:
    return child.repeated or child.occurrences > parent.occurrences


def _iter_text_slots(element: Pattern, best_container: Pattern) -> Iterator[Pattern]:
    for child in element.parts:
        if child.label == TEXT:
            if (
                element.name in _HEADINGS
                or child.link_chars <= _max_link_density(element) * child.chars
            ):
                yield child
        elif best_container in child.walk():
            yield from _iter_text_slots(child, best_container)
        elif "header" in _words(child) and element.name != "body":
            yield from _find_headline_slots(child, _HEADINGS)
        elif (
            not _is_boilerplate(child)
            and not _is_record_list(child)
            and not _is_link_list(child)
        ):
            yield from _iter_text_slots(child, best_container)


def _max_link_density(element: Pattern) -> float:
    """Return the link density above which a slot is navigation. Paragraphs get a higher limit."""
    return 0.9 if element.name == "p" else 0.5


def _is_link_list(element: Pattern) -> bool:
    slots = list(element.walk())
    link_chars = sum(slot.link_chars for slot in slots)
    total_chars = sum(slot.chars for slot in slots)
    return (
        element.name not in _HEADINGS
        and link_chars > _max_link_density(element) * total_chars
    )


def _is_record_list(element: Pattern) -> bool:
    """Return whether an element contains repeated multi-field records, such as comments."""
    return any(
        record.repeated
        and record.name in ("article", "div", "li")
        and sum(field.label == TEXT for field in record.walk()) > 1
        and any(field.name in ("article", "div") for field in record.walk())
        and not _contains_tag(record, "h2", "h3")
        for record in element.walk()
    )


def _find_preceding_headline(path: list[Pattern]) -> list[Pattern]:
    """Return the slots of the nearest page-specific headline before the article."""
    for parent, element in zip(reversed(path[:-1]), reversed(path)):
        for sibling in reversed(parent.parts[: parent.parts.index(element)]):
            if not _is_boilerplate(sibling) or (
                "header" in _words(sibling) and parent.name != "body"
            ):
                if slots := [
                    slot
                    for slot in _find_headline_slots(sibling, {"h1"})
                    if _has_variable_text(slot)
                ]:
                    return slots
    return []


def _find_headline_slots(element: Pattern, tag_names: Container[str]) -> list[Pattern]:
    headings = [node for node in element.walk() if node.name in tag_names]
    return [
        slot for heading in headings for slot in heading.parts if slot.label == TEXT
    ]


def _weighted_prose_length(element: Pattern) -> float:
    """Count the non-link characters in an element, down-weighting constant text."""
    slots = [slot for slot in element.walk() if slot.label == TEXT]
    non_link_chars = sum(slot.chars - slot.link_chars for slot in slots)
    return max(
        sum(map(_count_variable_chars, slots)), _CONSTANT_TEXT_WEIGHT * non_link_chars
    )


def _has_variable_text(element: Pattern) -> bool:
    return any(map(_count_variable_chars, element.walk()))


def _count_variable_chars(slot: Pattern) -> int:
    constant_chars = slot.pages * sum(slot.constants.values()) if slot.pages > 1 else 0
    return max(slot.chars - slot.link_chars - constant_chars, 0)


def _contains_tag(element: Pattern, *tag_names: str) -> bool:
    return any(node.name in tag_names for node in element.walk())


def _is_boilerplate(element: Pattern) -> bool:
    return element.name != "h1" and not _BOILERPLATE_KEYWORDS.isdisjoint(
        _words(element)
    )


def _words(element: Pattern) -> list[str]:
    return [
        word.lower()
        for word in _WORD.findall(_MODIFIER_CLASS_PATTERN.sub("", element.label))
    ]
