"""The package's jobs over a folder of tables, each as a function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatebook.llm import embeddings, fingerprints, language, likelihood, packing, pieces, quality_rules, url_reputation

ALLOWED_URLS = ("com/", "www.example.com/en/")
BLOCKED_URLS = ("example.com/en/", "net/es/", "net/fr/")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens: one row per piece, with its place and a checksum of its ids."""
    pieces = packing.token_pieces(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file())
    return packing.packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL, allowed or blocked by the rules above or by its host's reputation."""
    return url_reputation.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), ALLOWED_URLS, BLOCKED_URLS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word, line and symbol counts, and whether it is kept."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return quality_rules.judged(documents).select("doc_id", "measures.*", "base_failed", "kept")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents is never learned from."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    parser = language.fit(language.training_texts(documents, ~held_out))
    return language.identify(documents.withColumn("held_out", held_out), parser).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and its group of near-copies, by three-word shingles and at most 2 bits."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = fingerprints.near_copies(documents, shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's number of close vectors with the same label, and its group."""
    return embeddings.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they spell its text again."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = pieces.piece_ids(documents, tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", "ids", (F.col("restored") == F.col("text")).alias("exact"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under models of whole words and of subword pieces; a fifth is never learned from."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    found = likelihood.scored(documents, ~held_out, tokenizer_file("piece_bpe_32k.model"))
    return found.withColumn("learned", ~F.col("learned")).withColumnRenamed("learned", "held_out")
