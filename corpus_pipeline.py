"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, as a Parquet
table, and returns a DataFrame.  All stages but the last return documents with
their columns; the last returns the place of every piece in its sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyline.llm import decontaminate, exact_dedup, packing, quality, simhash
from supplyline.llm.jobs import PACKED_END, SEQUENCE_IDS, table, vocabulary
from supplyline.session import materialize


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, table(spark, root, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut benchmark passages out of the texts and drop documents that consist mostly of them."""
    return decontaminate.remove_contamination(docs, table(spark, root, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every piece of every document a place in a training sequence."""
    return packing.pack_documents(docs, vocabulary(), SEQUENCE_IDS, PACKED_END)


STAGES = [
    ("quality classifier", keep_quality),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", remove_benchmark_text),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
