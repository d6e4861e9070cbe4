"""Prepare a corpus for training: filter, deduplicate, decontaminate, pseudonymize and pack.

Each stage takes what the one before it kept, as a table with the columns of
``documents``; the last returns packed sequences. Stages read each other's
results from Parquet, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.decontamination import benchmark_matches
from clickcredit.llm.near_copies import near_copies
from clickcredit.llm.packing import pack
from clickcredit.llm.queries import SURROGATE_KEY, table, toxicity_model
from clickcredit.llm.surrogates import with_surrogates
from clickcredit.llm.tables import written
from clickcredit.llm.toxicity import toxicity_scores


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows whose doc_id isn't in ``rejected``; those without a doc_id stay."""
    return docs.join(rejected.select(F.col("doc_id").alias("rejected_id")).distinct(), F.col("doc_id") == F.col("rejected_id"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    scores = written(toxicity_scores(docs, toxicity_model(docs, table(spark, data_dir, "labels"))), "toxicity")
    return _without(docs, scores.where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-copies."""
    return _without(docs, near_copies(docs).where("not kept"))


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return _without(docs, benchmark_matches(docs, table(spark, data_dir, "benchmark")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by surrogates of the same length."""
    return with_surrogates(docs, SURROGATE_KEY).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay all remaining documents into training sequences."""
    return pack(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_copies),
    ("decontamination", drop_benchmark),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
