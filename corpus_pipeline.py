"""From raw documents to packed training sequences: quality rules, near and exact duplicates, packing.

Every stage takes (spark, docs, tables_dir), works on all documents that the one
before it kept, and returns a DataFrame; :func:`run` writes each result as
Parquet and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import lempel_ziv_dedup, near_duplicates, packing, quality
from tabulon.llm.pieces import default_tokenizer
from tabulon.llm.tables import keep, read_columns


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules; good labelled ones are the trusted text."""
    return quality.keep_good(docs, read_columns(spark, tables_dir, "labels", "doc_id", "quality"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_duplicates.keep_one_per_class(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that they share; n_chars follows the text."""
    cleaned = lempel_ziv_dedup.remove_repeats(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of all documents, packed into sequences of 1024."""
    return packing.pack_documents(docs, default_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name)
    return docs
