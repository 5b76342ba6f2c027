"""Prepare a training corpus: from raw documents to packed sequences.

Each stage takes ``(spark, docs, folder)`` and works on what the stage before it kept.
All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill.llm import language_id, line_dedup, packing, quality_rules, simhash
from hiremill.session import fresh_folder


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised."""
    return language_id.keep_identified(docs, language_id.learn_languages(docs))


def well_written(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the lowest id."""
    return simhash.keep_one_of_each(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier one has; those left without words go."""
    return line_dedup.remove_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents with their token ids and their places in the training sequences."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("language ID", identified),
    ("quality rules", well_written),
    ("SimHash near-dedup", without_near_copies),
    ("substring dedup", without_repeated_lines),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, writing and rereading the rows between them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
