"""Corpus jobs with their production settings.

Every job takes ``(spark, root)``; ``root`` holds the tables as
``{name}.parquet``.  The vocabulary file is found in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from supplyline.llm import (binary_buckets, decontaminate, exact_dedup, id_store, main_text, packing, quality, repeats, secrets,
                            simhash, url_filter)
from supplyline.session import new_run_folder

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_IDS = 4096
#: Ids that end a document in packed sequences, and in stored files and buckets.
PACKED_END, STORED_END = 1, 2
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
             ("net/fr/", "block")]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    return main_text.extract_pages(table(spark, root, "pages"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """A place in a training sequence for every piece of every document."""
    return packing.pack_documents(table(spark, root, "documents"), vocabulary(), SEQUENCE_IDS, PACKED_END)


def bucket_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of power-of-two lengths for every document."""
    return binary_buckets.split_documents(table(spark, root, "documents"), vocabulary(), SEQUENCE_IDS, STORED_END)


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, also behind encodings."""
    return secrets.scan_documents(table(spark, root, "documents"))


def find_benchmark_text(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    return decontaminate.find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the long strings that occur more than once."""
    return repeats.remove_repeats(table(spark, root, "documents"), as_text=True)


def mark_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_dedup.find_copies(table(spark, root, "documents")).select(
        "row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its fingerprint and its group of near-duplicates."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def store_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as coded token ids and list the documents as the files hold them."""
    path = new_run_folder(spark, "token-ids")
    id_store.write_ids(table(spark, root, "documents"), path, vocabulary(), STORED_END)
    return id_store.read_ids(spark, path)


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge(table(spark, root, "pages"), URL_RULES)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document."""
    return quality.score_documents(table(spark, root, "documents"), table(spark, root, "labels"))
