"""Jobs that bind the corpus operators to tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.alignment import align_vocabularies
from strata.llm.bpe import digest_round_trip, encode_documents
from strata.llm.centroids import cluster_vectors
from strata.llm.columns import SPACES
from strata.llm.line_repeats import remove_repeated_lines
from strata.llm.near_duplicates import near_duplicates
from strata.llm.ngram_scores import score_documents
from strata.llm.packing import document_pieces, pack_pieces
from strata.llm.quality_rules import judge_documents, measure_rules
from strata.llm.repeated_passages import remove_repeated_passages
from strata.llm.storage import stored
from strata.llm.token_counts import count_tokens
from strata.llm.tokens import tokenizer_file
from strata.llm.training_order import token_stream, write_training_order
from strata.llm.url_filter import filter_urls
from strata.llm.vector_links import link_vectors
from strata.session import new_location

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

ORDER_KEY = 20240229  # picks one of the possible training orders


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeated passages took and a digest of the words that stay."""
    docs = remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of two-word shingles are at least 80 per cent alike."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=2)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host, path, the URL rule that fits it, and whether it is allowed or blocked."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return filter_urls(_table(spark, folder, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document, whether it fails the base rules, and whether it is kept."""
    measured = measure_rules(_table(spark, folder, "documents").select("doc_id", "source", "text")).drop("text")
    return judge_documents(stored(measured, "quality")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its lines, how many of them repeat earlier runs, and a digest of what stays."""
    docs = remove_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_removed_lines", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents' token ids and their places in sequences of at most 2048 ids."""
    return pack_pieces(document_pieces(_table(spark, folder, "documents"), tokenizer_file()))


def training_order_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as shards of token sequences in training order; one row per sequence tells where."""
    docs = _table(spark, folder, "documents").select("text", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return write_training_order(token_stream(docs, tokenizer_file()), new_location(spark, "training_order"), ORDER_KEY)


def tokenizer_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token count and digests of its ids and of the text decoded from them."""
    tokenizer = tokenizer_file()
    encoded = encode_documents(_table(spark, folder, "documents"), tokenizer)
    return digest_round_trip(encoded, tokenizer)


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings of one label with a cosine of at least 0.98."""
    return link_vectors(_table(spark, folder, "embeddings"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under a unigram and an n-gram model of the corpus."""
    return score_documents(_table(spark, folder, "documents"))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's cluster after five rounds with 40 centroids, and how tight the clusters are."""
    return cluster_vectors(_table(spark, folder, "embeddings"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size in bytes and in tokens of the lower-casing vocabulary with word ends."""
    return count_tokens(_table(spark, folder, "documents"), tokenizer_file(name="word_bpe_49k.json"))


def aligned_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how its tokens in two vocabularies overlap and how usual those overlaps are."""
    return align_vocabularies(_table(spark, folder, "documents"), tokenizer_file(), tokenizer_file(name="piece_bpe_32k.model"))
