"""Test URL rules, word segmentation and naive Bayes classification. All URLs are synthetic."""

import math
from collections import Counter
from itertools import islice, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from certfleet.llm import queries
from certfleet.llm.url_filter import SEED_WORDS, Segmenter, filter_urls
from tests.llm.support import collect_by_id, with_conflicting_columns


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=9))
def test_viterbi_finds_minimum_cost_segmentation(hostname):
    segmenter = Segmenter({"a": 50, "ab": 30, "bc": 20, "abc": 1, "cab": 9})

    def compute_min_cost(suffix: str) -> float:
        costs = (
            segmenter.cost(suffix[: i + 1]) + compute_min_cost(suffix[i + 1 :])
            for i in range(len(suffix))
        )
        return min(costs, default=0.0)

    words = segmenter.split(hostname)
    assert "".join(words) == hostname
    assert sum(map(segmenter.cost, words)) == pytest.approx(compute_min_cost(hostname))


def test_applies_rules_and_handles_edge_case_urls(spark):
    cases = [
        (
            "h://WWW.Example.com/en/a?/b",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/#top",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?next=/en/", "example.com", "", None, "allow"),
        ("x://net/es/y://z\n/", "net", "/es/y://z\n/", "net/es/", "block"),
        ("http://É.net:80/fr/", "É.net:80", "/fr/", None, "allow"),
        (f"http://{'a' * 20_000}.net/fr", f"{'a' * 20_000}.net", "/fr", None, "allow"),
        ("example.net/fr/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages_df = with_conflicting_columns(
        pages(spark, [(None, url, None) for url, *_ in cases]), "host", "rule", "words"
    )
    results = filter_urls(pages_df, queries.URL_RULES).collect()
    assert Counter(row[1:5] for row in results) == Counter(case[1:] for case in cases)
    assert filter_urls(pages(spark, [])).count() == 0


def test_classifier_matches_naive_bayes_and_generalizes_beyond_seed_words(spark):
    title = "<title>Lucky garden news: cheap winner recipes</title>"
    seed_urls = [
        "luckycasinowinner.test/bonus",
        "cheappills.test/bonus",
        "luckypokerwinner.test/",
    ] * 3
    other_urls = [
        "luckywinner.test/bonus",
        *["gardennews.test/roses", "cheaprecipes.test/soup"] * 20,
    ]
    urls = list(enumerate(seed_urls + other_urls))
    results = collect_by_id(
        filter_urls(
            pages(spark, [(page_id, f"http://{url}", title) for page_id, url in urls])
        ),
        "page_id",
    )
    assert results[0].words == ["lucky", "casino", "winner", "test", "bonus"]
    assert [
        page_id for page_id, row in sorted(results.items()) if row.verdict == "block"
    ] == list(range(10))

    word_counts = {True: Counter(), False: Counter()}
    for page_id, row in results.items():
        word_counts[page_id < len(seed_urls)].update(row.words)
    vocab_size = len(word_counts[True] | word_counts[False])

    def log_likelihood(words, is_blocked):
        total = word_counts[is_blocked].total() + 0.1 * vocab_size
        return sum(
            math.log((word_counts[is_blocked][word] + 0.1) / total) for word in words
        )

    prior_log_odds = math.log((len(seed_urls) + 1) / (len(other_urls) + 1))
    for row in results.values():
        log_likelihood_ratio = log_likelihood(row.words, True) - log_likelihood(
            row.words, False
        )
        assert row.block_log_odds == pytest.approx(
            prior_log_odds + log_likelihood_ratio
        )


def test_sample_pages_without_matching_rule_are_blocked_by_seed_words(spark, data_root):
    results = queries.url_verdicts(spark, str(data_root / "sf0.1")).collect()
    assert len(results) == 2500
    unmatched_rows = [row for row in results if row.rule is None]
    seed_page_ids = {
        row.page_id
        for row in unmatched_rows
        if any(seed in row.host for seed in SEED_WORDS)
    }
    assert (
        seed_page_ids
        == {row.page_id for row in unmatched_rows if row.verdict == "block"}
        != set()
    )


def test_rare_word_is_not_split_in_large_vocabulary(spark):
    frequent_words = map("".join, islice(product("bcfghjklmn", repeat=6), 200_001))
    title = f"<title>dry dry {' '.join(frequent_words)}</title>"
    rows = [(page_id, "http://garden.test/", title) for page_id in range(2)]
    rows += [
        (2, "http://dryads.test/", "<title>Dryads</title>"),
        (3, "http://poker.test/", None),
    ]
    results = collect_by_id(filter_urls(pages(spark, rows)), "page_id")
    assert (results[2].words, results[2].verdict) == (["dryads", "test"], "allow")
    assert results[3].verdict == "block"


def test_host_segmentation_matches_full_vocabulary_segmenter(cramped_spark):
    word_counts = {
        "sun": 9,
        "flower": 9,
        "sunflower": 1,
        "été": 2,
        "𐐨𐐩": 2,
        "ab" * 12: 1,
        "other": 500,
    }
    title = f"<title>{' '.join(Counter(word_counts).elements())}</title>"
    words = [*word_counts.keys() - {"other"}, "poker", "zz", "4"]
    rows = [
        (None, f"http://{first}{second}.test/", None)
        for first, second in product(words, repeat=2)
    ]
    rows += [(page_id, "http://sunflower.test/", None) for page_id in range(20)] + [
        (None, None, title)
    ]
    results = filter_urls(pages(cramped_spark, rows)).collect()
    reference_segmenter = Segmenter(dict.fromkeys(SEED_WORDS, 1) | word_counts)
    assert len(results) == len(rows)
    assert [row.words for row in results] == [
        reference_segmenter.split(row.host) for row in results
    ]
