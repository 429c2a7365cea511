"""Filter pages by URL, using explicit rules first and then a classifier over the URL's words.

Hostnames concatenate words, as in ``cheappills``. They are segmented with the Viterbi algorithm,
using a unigram model built from the input pages. Multinomial naive Bayes then scores the words in
the host and path. It is trained on the same pages, labeling those with a seed word in their host as
examples to block, and so learns the other words that such sites use.
"""

import math
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certfleet.llm.batches import map_batches
from certfleet.llm.urls import url_host, url_path
from certfleet.operators.skew import skew_join, skew_join_with_counts
from certfleet.sources.workspace import materialize, materialize_with_metrics

# Words found in the hostnames of gambling, pornographic, drug-selling, ad and abusive sites.
SEED_WORDS = (
    *("bets", "betting", "casino", "gambling", "jackpot", "poker"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "viagra"),
    *("ads", "adserver", "malware", "phishing", "spam", "warez"),
)

_MAX_WORD_LENGTH = 24
_WORD_BUCKETS = 1 << 20
_SMOOTHING = 0.1
_LETTER_RUN = re.compile(r"[^\W\d_]+")


class Rule(NamedTuple):
    """Allows or blocks the URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    seed_words: Sequence[str] = SEED_WORDS,
) -> DataFrame:
    """Classify every page's ``url``, regardless of its id. ``html`` titles extend the vocabulary.

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule``, ``verdict`` (``allow``
    or ``block``), the URL's ``words`` and the classifier's ``block_log_odds``. Rules take
    precedence over the classifier, and the first rule wins ties on length. A null or malformed URL
    has no words and is classified by the prior. URLs with zero log-odds are allowed. If no host
    contains a seed word, only rules can block. Word counts cover all pages, and hostname
    segmentation applies no minimum word frequency.

    URLs are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    url = F.col("url")
    parsed_urls = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    hosts = _segment_hosts(parsed_urls, _count_words(pages), seed_words)
    tokenized = skew_join_with_counts(
        parsed_urls, hosts, ["host"], "pages", "inner"
    ).select(
        *parsed_urls.columns,
        F.concat("host_words", _extract_words(F.col("path"))).alias("words"),
        F.arrays_overlap("host_words", F.lit(list(seed_words))).alias("seeded"),
    )
    tokenized = materialize(tokenized, "url-words")

    scored = tokenized.withColumns(
        {"rule": _longest_matching_rule(rules), "odds": _block_log_odds(tokenized)}
    )
    predicted_verdict = F.when(F.col("odds") > 0, "block").otherwise("allow")
    return scored.select(
        *parsed_urls.columns,
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", predicted_verdict).alias("verdict"),
        "words",
        F.col("odds").alias("block_log_odds"),
    )


class Segmenter:
    """Segments concatenated names into their most likely words using unigram counts.

    If ``total`` is given for the full vocabulary, ``counts`` only needs the words in the names.
    """

    def __init__(self, counts: Mapping[str, int], total: int | None = None):
        self._log_total = math.log(
            (sum(counts.values()) if total is None else total) + 1
        )
        self._costs = {
            word: self._log_total - math.log(count) for word, count in counts.items()
        }

    def cost(self, word: str) -> float:
        """Return a word's negative log-probability. Unknown words are penalized 10x per letter."""
        return self._costs.get(word) or self._log_total + len(word) * math.log(10)

    def split(self, name: str) -> list[str]:
        """Segment each run of letters in a name into words."""
        return [
            word
            for letters in _LETTER_RUN.findall(name)
            for word in self._viterbi(letters)
        ]

    def _viterbi(self, letters: str) -> list[str]:
        best_paths = [(0.0, 0)]
        for stop in range(1, len(letters) + 1):
            starts = range(max(stop - _MAX_WORD_LENGTH, 0), stop)
            best_paths.append(
                min((best_paths[i][0] + self.cost(letters[i:stop]), i) for i in starts)
            )
        words, stop = [], len(letters)
        while stop:
            start = best_paths[stop][1]
            words.append(letters[start:stop])
            stop = start
        return words[::-1]


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _count_words(pages: DataFrame) -> DataFrame:
    """Count each explicitly delimited ``word`` in titles, paths and hyphenated host labels."""
    labels = F.split(url_host(F.col("url")), r"\.")
    title = F.regexp_extract("html", "(?i)<title[^<>]*>([^<]*)", 1)
    delimited_text = F.concat_ws(
        " ",
        F.regexp_replace(title, r"&#?\w+;", " "),
        url_path(F.col("url")),
        F.filter(labels, lambda label: label.contains("-")),
    )
    words = pages.select(F.explode(_extract_words(delimited_text)).alias("word"))
    return (
        words.filter(F.length("word").between(2, _MAX_WORD_LENGTH))
        .groupBy("word")
        .count()
    )


def _segment_hosts(
    urls: DataFrame, word_counts: DataFrame, seed_words: Sequence[str]
) -> DataFrame:
    """Return each distinct ``host`` with its ``pages`` count and segmented ``host_words``.

    Seed words missing from the vocabulary are assigned the minimum word count.
    """
    word_counts, metrics = materialize_with_metrics(
        word_counts,
        "word-counts",
        total=F.coalesce(F.sum("count"), F.lit(0)),
        rarest=F.coalesce(F.min("count"), F.lit(1)),
        seeds=F.collect_set(
            F.when(F.col("word").isin(list(seed_words)), F.col("word"))
        ),
    )
    missing_seed_counts = dict.fromkeys(
        set(seed_words) - set(metrics["seeds"]), metrics["rarest"]
    )
    total = metrics["total"] + sum(missing_seed_counts.values())

    def segment_batch(batch: pa.RecordBatch) -> dict:
        words = [
            Segmenter(
                missing_seed_counts | dict(known_counts.as_py() or ()), total
            ).split(host)
            for host, known_counts in zip(batch["host"].to_pylist(), batch["known"])
        ]
        host_words = pa.array(words, pa.list_(pa.string()))
        return {
            "host": batch["host"],
            "pages": batch["pages"],
            "host_words": host_words,
        }

    # Key substrings by a numeric id: repeating the hostname would be quadratic in its length.
    hosts = urls.groupBy("host").agg(F.count("*").alias("pages"))
    hosts = materialize(
        hosts.withColumn("host_id", F.monotonically_increasing_id()), "hosts"
    )
    candidates = hosts.select(
        "host_id", F.explode(_substrings(F.col("host"))).alias("word")
    )
    host_vocab = (
        skew_join(candidates, word_counts, ["word"], "inner")
        .groupBy("host_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "count"))).alias("known")
        )
    )
    schema = "host string, pages long, host_words array<string>"
    segmented_hosts = map_batches(
        hosts.join(host_vocab, "host_id", "left"), segment_batch, schema
    )
    return materialize(segmented_hosts, "host-words")


def _substrings(name: Column) -> Column:
    """Return the distinct alphabetic substrings of a name with a valid word length."""

    def get_prefixes(window: Column) -> Column:
        lengths = F.sequence(F.lit(2), F.length(window))
        return F.transform(lengths, lambda length: F.left(window, length))

    windows = F.regexp_extract_all(
        name, F.lit(rf"(?=(\p{{L}}{{2,{_MAX_WORD_LENGTH}}}))"), 1
    )
    return F.array_distinct(F.flatten(F.transform(windows, get_prefixes)))


def _block_log_odds(tokenized: DataFrame) -> Column:
    """Train naive Bayes on all rows and return the log-odds. Feature hashing bounds model size."""
    buckets = F.transform(
        "words", lambda word: F.pmod(F.xxhash64(word), F.lit(_WORD_BUCKETS))
    )
    class_aggs = [
        F.count_if("seeded").alias("block"),
        F.count_if(~F.col("seeded")).alias("allow"),
    ]
    class_counts = tokenized.agg(*class_aggs).first()
    prior = math.log((class_counts.block + 1) / (class_counts.allow + 1))
    if not all(class_counts):
        return F.lit(prior)

    occurrences = tokenized.select("seeded", F.explode(buckets).alias("bucket"))
    bucket_counts = occurrences.groupBy("bucket").agg(*class_aggs).toArrow()
    block, allow = (
        bucket_counts[label].to_numpy() + _SMOOTHING for label in ("block", "allow")
    )
    log_ratios = np.zeros(_WORD_BUCKETS)
    bucket_ids = bucket_counts["bucket"].to_numpy()
    log_ratios[bucket_ids] = np.log(block / math.fsum(block)) - np.log(
        allow / math.fsum(allow)
    )
    model = tokenized.sparkSession.sparkContext.broadcast(log_ratios)

    @F.arrow_udf("double")
    def sum_log_ratios(bucket_lists: pa.Array) -> pa.Array:
        row_ids = np.repeat(
            np.arange(len(bucket_lists)), bucket_lists.value_lengths().to_numpy()
        )
        sums = np.bincount(
            row_ids, model.value[bucket_lists.flatten().to_numpy()], len(bucket_lists)
        )
        return pa.array(sums, pa.float64())

    return prior + sum_log_ratios(buckets)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    host = F.concat(F.lit("."), "host")
    path = F.col("path")
    rule_matches = [
        F.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
