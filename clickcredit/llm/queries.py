"""The operations of this package as functions of (spark, data_dir) over Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.backoff_scores import backoff_scores
from clickcredit.llm.decontamination import benchmark_matches
from clickcredit.llm.license_notices import BASE, NOTICES, license_notices
from clickcredit.llm.near_copies import near_copies
from clickcredit.llm.neighbour_graph import similar_vectors
from clickcredit.llm.packing import pack
from clickcredit.llm.prefix_forest import nearest_vectors
from clickcredit.llm.surrogates import with_surrogates
from clickcredit.llm.token_counts import count_after_edits
from clickcredit.llm.toxicity import Model, toxicity_scores, train_on

# Mark-up characters in a row, numbers too long to be quantities, and web addresses.
CLUTTER = r"[*#$%&!|=_~]{3,}|\d{9,}|https?://\S+"
SURROGATE_KEY = "corpus-surrogates"
HELD_OUT_SHARE = 5  # one in so many documents never trains the toxicity model


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices per document: places of the base phrases, and the labels of all notices.

    ``score`` is the share of its phrase that the closest notice has unchanged.
    """
    base = F.filter("notices", lambda n: (n["errors"] == 0) & n["phrase"].isin([phrase for phrase, _, _ in NOTICES[:BASE]]))
    places = F.transform("base", lambda n: n["word"])
    likeness = F.transform("notices", lambda n: 1 - n["errors"] / F.length(n["phrase"]))
    found = license_notices(table(spark, data_dir, "documents")).withColumn("base", base)
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct("notices.label")), ",").alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"),
        "notices",
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose shingle sets are equal for 85 hundredths or more."""
    return near_copies(table(spark, data_dir, "documents"), width=5, percent=85)


def edited_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document before and after clutter is replaced by a space."""
    return count_after_edits(table(spark, data_dir, "documents"), CLUTTER, " ")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or in parts of any order."""
    return benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fluency by the n-grams of all the others."""
    scores = backoff_scores(table(spark, data_dir, "documents"))
    return scores.withColumn("score_per_word", F.col("log_score") / F.nullif(F.col("n_words"), F.lit(0)))


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of a label with a cosine of 0.93 or more."""
    return similar_vectors(table(spark, data_dir, "embeddings"), cosine=0.93)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_SHARE == 0, F.lit(False))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> Model:
    """A model fitted on labelled documents that aren't held out."""
    return train_on(documents, labels.where(~held_out()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the ones that no training saw marked."""
    documents = table(spark, data_dir, "documents")
    scores = toxicity_scores(documents, toxicity_model(documents, table(spark, data_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def surrogate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    return with_surrogates(table(spark, data_dir, "documents"), SURROGATE_KEY)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens laid into training sequences, with a checksum for each piece."""
    pieces = pack(table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
