"""Queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certfleet.llm import sentence_pieces
from certfleet.llm.corpus import read_table, select_texts
from certfleet.llm.exact_dedup import find_exact_duplicates
from certfleet.llm.html_extraction import extract_main_text
from certfleet.llm.near_dedup import cluster_near_duplicates
from certfleet.llm.packing import SequenceCapacity, pack_pieces
from certfleet.llm.passage_dedup import remove_duplicate_passages
from certfleet.llm.quality import fit_quality_model, score_quality
from certfleet.llm.sharding import (
    assign_shards,
    build_uniform_tree,
    shard_for_key,
    add_shard,
)
from certfleet.llm.tokenizing import tokenize_into_pieces, get_tokenizer_path
from certfleet.llm.top_k import quantize, top_k_inner_product
from certfleet.llm.url_filter import Rule, filter_urls

SHARD_COUNT = 40
RECORD_HEADER_BYTES = 16
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same whitespace-normalized text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "in_history"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size, checksum and assignment after adding a shard."""
    tree = build_uniform_tree(SHARD_COUNT)
    records = select_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.octet_length("text").cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rebalanced_shard = shard_for_key(F.col("doc_id"), add_shard(tree))
    return assign_shards(records, tree).withColumn("grown_shard", rebalanced_shard)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    scored = score_with_holdout(docs, labels)
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to the words in its URL."""
    verdicts = filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.withColumn("words", F.array_join("words", " "))


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    docs = select_texts(read_table(spark, data_dir, "documents"))
    return remove_duplicate_passages(docs).select(
        "doc_id", "text", F.size("spans").alias("removed_spans"), "removed_words"
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = sentence_pieces.encode(docs, get_tokenizer_path(PIECE_MODEL))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner-product neighbors of each embedding whose id is divisible by 50."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k_inner_product(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of at most 2048 tokens."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def score_with_holdout(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train with a fixed third of the labels held out, then score all documents."""
    return score_quality(docs, fit_quality_model(docs, labels.filter(~_is_holdout())))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences, replacing each piece's token ids with a checksum."""
    capacity = SequenceCapacity()
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(PACKING_TOKENIZER), capacity.tokens
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
