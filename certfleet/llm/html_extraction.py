"""Extract the main text of web pages using a wrapper inferred for each host.

Inference uses every page, without sampling. Each task first pre-aggregates its pages by host and
shape. The shapes are then aligned in a tree reduction, which spreads even the largest host over
many tasks. A second pass aligns each page with its host's wrapper and reads the article slots.

A wrapper is joined to every page of its host, so it stores only the most frequent parts of each
element. If any parts were pruned (the wrapper is ``crowded``), the host's pages are re-aggregated
into one row per part, and each page is joined with the rows for its own parts.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certfleet.llm.article_slots import find_article_slots
from certfleet.llm.batches import split_batches
from certfleet.llm.corpus import null_to_empty
from certfleet.llm.html_tokens import Page, Tokenizer
from certfleet.llm.urls import url_host
from certfleet.llm.wrappers import (
    Pattern,
    fingerprint,
    from_json,
    part_keys,
    pattern_of,
    to_json,
)
from certfleet.operators.skew import skew_join, skew_join_with_counts
from certfleet.sources.workspace import materialize

_PARTIAL_WRAPPER_SCHEMA = "host string, part string, branch string, wrapper string"
_KEYED_PAGE_SCHEMA = "page_id long, url string, html string, keys string"
_ROOT_PART_KEY = ""
_BRANCHES_BY_LEVEL = (4096, 64, 1)
_SHAPE_CACHE_SIZE = 2048
_WRAPPER_CACHE_SIZE = 64
_ROWS_PER_BATCH = 256
_COUNTING_BATCH_BYTES = 1 << 23


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return each ``host`` with its inferred ``wrapper`` as JSON and its page count in ``pages``.

    ``part`` is empty in the host-level row. A host with a crowded wrapper gets an additional row
    for every part of its pages, with the part key in ``part``.
    """
    host_pages = _with_hosts(pages)
    partial_wrappers = host_pages.select("host", "html").mapInArrow(
        _summarize_shapes, _PARTIAL_WRAPPER_SCHEMA
    )
    wrappers = materialize(_merge_partial_wrappers(partial_wrappers), "wrappers")
    crowded_wrappers = wrappers.filter(_is_crowded())
    if crowded_wrappers.isEmpty():
        return wrappers
    part_counts = (
        skew_join_with_counts(host_pages, crowded_wrappers, ["host"], "pages", "inner")
        .select("host", "html", "wrapper")
        .mapInArrow(_count_parts, _PARTIAL_WRAPPER_SCHEMA)
        .withColumn("branch", F.spark_partition_id().cast("string"))
    )
    return wrappers.union(
        materialize(_merge_partial_wrappers(part_counts), "wrapper-parts")
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for every row, regardless of its id.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. A page that is null or has no article produces an empty string. Pages without a
    usable URL are grouped as one host. Precomputed ``wrappers`` may be passed; any parts of a page
    they do not cover are scored using that page alone.

    Pages are never truncated, other columns are ignored, and empty input produces no rows.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    if "part" not in wrappers.columns:
        wrappers = wrappers.withColumn("part", F.lit(_ROOT_PART_KEY))
    is_root = F.col("part") == _ROOT_PART_KEY
    joined_pages = skew_join_with_counts(
        _with_hosts(pages), wrappers.filter(is_root), ["host"], "pages"
    )
    extraction_input = joined_pages.select(
        "page_id", "url", "html", "wrapper", F.lit(False).alias("by_part")
    )
    if not (part_counts := wrappers.filter(~is_root)).isEmpty():
        pages_with_counts = _with_part_counts(
            joined_pages.filter(_is_crowded()), part_counts
        )
        extraction_input = extraction_input.filter(~_is_crowded()).unionByName(
            pages_with_counts
        )
    return extraction_input.mapInArrow(
        _extract_articles, "page_id long, url string, text string"
    )


def _with_hosts(pages: DataFrame) -> DataFrame:
    host = url_host(F.col("url")).alias("host")
    return pages.select(
        F.col("page_id").cast("long"), "url", host, null_to_empty("html")
    )


def _is_crowded() -> Column:
    return F.get_json_object("wrapper", "$.crowded").isNotNull()


def _merge_partial_wrappers(partial_wrappers: DataFrame) -> DataFrame:
    for branch_count in _BRANCHES_BY_LEVEL:
        partial_wrappers = (
            partial_wrappers.withColumn(
                "parent", F.pmod(F.xxhash64("branch"), F.lit(branch_count))
            )
            .repartition("host", "part", "parent")
            .sortWithinPartitions("host", "part", "parent", "branch")
            .mapInArrow(_merge_branches, _PARTIAL_WRAPPER_SCHEMA)
        )
    page_count = F.get_json_object("wrapper", "$.pages").cast("long").alias("pages")
    return partial_wrappers.select("host", "part", "wrapper", page_count)


def _with_part_counts(pages: DataFrame, part_counts: DataFrame) -> DataFrame:
    """Replace each page's ``wrapper`` with one JSON line per part, left empty for unknown parts."""
    keyed_pages = materialize(
        pages.mapInArrow(_add_part_keys, _KEYED_PAGE_SCHEMA), "keyed-pages"
    )
    keyed_pages = keyed_pages.withColumn("shape", F.unhex(F.sha2("keys", 256)))
    shapes = materialize(keyed_pages.groupBy("shape", "keys").count(), "shapes")
    shape_parts = shapes.select(
        "shape", "count", F.posexplode(F.split("keys", " ")).alias("at", "part")
    )
    json_lines = F.sort_array(F.collect_list(F.struct("at", null_to_empty("wrapper"))))[
        "wrapper"
    ]
    counts_by_shape = (
        skew_join(shape_parts, part_counts.select("part", "wrapper"), ["part"])
        .groupBy("shape", "count")
        .agg(F.array_join(json_lines, "\n").alias("wrapper"))
    )
    counts_by_shape = materialize(counts_by_shape, "shape-counts")
    pages_with_counts = skew_join_with_counts(
        keyed_pages.drop("keys"), counts_by_shape, ["shape"], "count"
    )
    return pages_with_counts.select(
        "page_id", "url", "html", "wrapper", F.lit(True).alias("by_part")
    )


def _summarize_shapes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate slot statistics into one row per host and shape in each batch."""
    tokenizer = Tokenizer()

    @lru_cache(_SHAPE_CACHE_SIZE)
    def get_shape(tokens: tuple[str, ...]) -> tuple[Pattern, str]:
        shape = pattern_of(tokens)
        return shape, shape.expression()

    for batch in batches:
        summaries: dict[tuple[str, str], Pattern] = {}
        for row in _rows([batch]):
            page = tokenizer.read(row["html"])
            shape, expression = get_shape(page.tokens)
            if (key := (row["host"], expression)) not in summaries:
                summaries[key] = shape.blank()
            _accumulate_page_counts(summaries[key], shape, page)
        yield from _to_wrapper_batches(
            (host, _ROOT_PART_KEY, expression, summary)
            for (host, expression), summary in summaries.items()
        )


def _count_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate part statistics into one row per host and part in each batch."""
    find_parts = _make_part_finder()
    for batch in split_batches(batches, _COUNTING_BATCH_BYTES):
        summaries: dict[tuple[str, str], Pattern] = {}
        for row in _rows([batch]):
            page, parts = find_parts(row)
            for key, part in parts.items():
                summary = summaries.setdefault((row["host"], key), Pattern(part.label))
                summary.repeated |= part.repeated
                _accumulate_page_counts(summary, part, page)
        yield from _to_wrapper_batches(
            (*key, "", summary) for key, summary in summaries.items()
        )


def _add_part_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    find_parts = _make_part_finder()
    for batch in split_batches(batches):
        keys = pa.array(
            [" ".join(find_parts(row)[1]) for row in batch.to_pylist()], pa.string()
        )
        yield batch.select(["page_id", "url", "html"]).append_column("keys", keys)


def _make_part_finder() -> Callable[[dict], tuple[Page, dict[str, Pattern]]]:
    """Return a function that parses a row into a page and its shape's parts by key, in order."""
    tokenizer = Tokenizer()
    get_shape = lru_cache(_SHAPE_CACHE_SIZE)(pattern_of)
    parse_wrapper = lru_cache(_WRAPPER_CACHE_SIZE)(from_json)

    def find_parts(row: dict) -> tuple[Page, dict[str, Pattern]]:
        page = tokenizer.read(row["html"])
        shape = get_shape(page.tokens)
        return page, dict(
            zip(
                part_keys(shape, parse_wrapper(row["wrapper"]), row["host"]),
                shape.walk(),
            )
        )

    return find_parts


def _accumulate_page_counts(summary: Pattern, shape: Pattern, page: Page) -> None:
    """Add a page's counts to ``summary``, a pattern with the same shape, in place."""
    texts = [page.blocks[block_index] for block_index in shape.blocks]
    constant_candidates = texts if summary.constants or not summary.pages else ()
    summary.observe(1, {fingerprint(text): len(text) for text in constant_candidates})
    summary.occurrences += shape.occurrences
    summary.chars += sum(map(len, texts))
    summary.link_chars += sum(
        page.link_chars[block_index] for block_index in shape.blocks
    )
    for summary_part, shape_part in zip(summary.parts, shape.parts):
        _accumulate_page_counts(summary_part, shape_part, page)


def _merge_branches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine rows by branch, then align each parent's branches in a deterministic order."""

    def merge_group(rows: Iterable[dict]) -> Pattern:
        branches = (
            reduce(
                Pattern.absorb, (from_json(row["wrapper"]) for row in branch_rows)
            ).prune()
            for _, branch_rows in groupby(rows, itemgetter("branch"))
        )
        return reduce(lambda wrapper, branch: wrapper.absorb(branch).prune(), branches)

    groups = groupby(_rows(batches), itemgetter("host", "part", "parent"))
    return _to_wrapper_batches(
        (host, part, str(parent), merge_group(rows))
        for (host, part, parent), rows in groups
    )


def _extract_articles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokenizer, reader = Tokenizer(), _ArticleReader()
    for batch in split_batches(batches):
        html_sources, *wrapper_args = (
            batch[name].to_pylist() for name in ("html", "wrapper", "by_part")
        )
        texts = pa.array(
            map(reader.read, map(tokenizer.read, html_sources), *wrapper_args),
            pa.string(),
        )
        yield batch.select(["page_id", "url"]).append_column("text", texts)


class _ArticleReader:
    """Extract article text, caching the slot selection by wrapper and page shape."""

    def __init__(self):
        self._shape_of = lru_cache(_SHAPE_CACHE_SIZE)(pattern_of)
        self._choices: dict[tuple, list[tuple[int, dict]]] = {}

    def read(self, page: Page, wrapper: str | None, by_part: bool) -> str:
        shape = self._shape_of(page.tokens)
        parts = list(shape.walk())
        block_indices = [
            block_index
            for slot_index, template_texts in self._choose(
                page, shape, wrapper, by_part
            )
            for block_index in parts[slot_index].blocks
            if not template_texts
            or fingerprint(page.blocks[block_index]) not in template_texts
        ]
        return "\n".join(
            page.blocks[block_index] for block_index in sorted(block_indices)
        )

    def _choose(
        self, page: Page, shape: Pattern, wrapper: str | None, by_part: bool
    ) -> list[tuple[int, dict]]:
        """Return each article slot's index in ``shape.walk()`` and its template texts."""
        cache_key = (wrapper, shape.expression())
        if cache_key in self._choices:
            return self._choices[cache_key]
        page_pattern = shape.blank()
        _accumulate_page_counts(page_pattern, shape, page)
        if by_part:
            all_matched = _apply_part_counts(page_pattern, wrapper.split("\n"))
        else:
            all_matched = wrapper is not None and _apply_wrapper_counts(
                page_pattern, from_json(wrapper)
            )
        part_indices = {part: index for index, part in enumerate(page_pattern.walk())}
        selected_slots = [
            (part_indices[slot], texts)
            for slot, texts in find_article_slots(page_pattern)
        ]
        if len(self._choices) >= _SHAPE_CACHE_SIZE:
            self._choices.clear()
        if all_matched:
            self._choices[cache_key] = selected_slots
        return selected_slots


def _apply_wrapper_counts(page_pattern: Pattern, wrapper: Pattern) -> bool:
    """Copy wrapper counts to the matching page parts and return whether every part matched."""
    _copy_counts(page_pattern, wrapper)
    cursor, all_matched = 0, True
    for part in page_pattern.parts:
        match_index = wrapper.find(part, cursor)
        if match_index is None:
            all_matched = False
        else:
            all_matched &= _apply_wrapper_counts(part, wrapper.parts[match_index])
            cursor = match_index + 1
    return all_matched


def _apply_part_counts(page_pattern: Pattern, json_lines: list[str]) -> bool:
    """Like ``_apply_wrapper_counts``, but read the counts from one JSON line per page part."""
    for part, line in zip(page_pattern.walk(), json_lines, strict=True):
        if line:
            _copy_counts(part, from_json(line))
    return all(json_lines)


def _copy_counts(target: Pattern, source: Pattern) -> None:
    target.pages, target.occurrences = source.pages, source.occurrences
    target.chars, target.link_chars = source.chars, source.link_chars
    target.constants, target.repeated = source.constants, source.repeated


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in split_batches(batches) for row in batch.to_pylist())


def _to_wrapper_batches(
    records: Iterator[tuple[str, str, str, Pattern]],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(records, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "host": host,
                    "part": part,
                    "branch": branch,
                    "wrapper": to_json(pattern),
                }
                for host, part, branch, pattern in chunk
            ]
        )
