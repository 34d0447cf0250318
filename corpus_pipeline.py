"""Turns raw documents into packed training sequences, one stage after another.

Each stage takes (spark, docs, tables_dir) and returns a table that is written as Parquet and
read again as the next stage's ``docs``.  All but the last keep the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicbayes.llm import contamination, language, near_duplicates, packing, personal_data
from topicbayes.session import reliable
from topicbayes.sources.tables import table_path


def document_key() -> Column:
    """Tells documents apart by doc_id and text, so that a repeated or missing doc_id never removes another text."""
    return F.xxhash64("doc_id", "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without text or without a letter, and names the language of those that have none."""
    model = language.train(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("\0found", language.predicted_language(docs, model)["lang_pred"]).where(F.col("\0found") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "\0found")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near copies; one without doc_id only if no other has one.

    Groups are made of keys.  Texts move only where a document is repeated as it is, with the same doc_id.
    """
    found = near_duplicates.near_duplicates(docs.select(document_key().alias("doc_id"), "text"))
    groups = found.groupBy(F.col("doc_id").alias("key")).agg(F.min("component_id").alias("group"), F.count("*").alias("rows"))
    named = docs.select(document_key().alias("key"), "doc_id").join(groups, "key")
    kept = named.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key", "rows")).alias("first")).select("first.key", "first.rows")
    kept = reliable(kept, "kept-documents")
    chosen = lambda rows: docs.withColumn("\0key", document_key()).join(kept.where(rows).select(F.col("key").alias("\0key")), "\0key", "left_semi")
    return chosen("rows = 1").unionByName(chosen("rows > 1").dropDuplicates(["\0key"])).select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text."""
    tests = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = contamination.find_contamination(docs.select(document_key().alias("doc_id"), "text"), tests)
    return docs.join(found.where("contaminated").select(F.col("doc_id").alias("\0key")), document_key() == F.col("\0key"), "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return personal_data.redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 1024.

    Executors still hold memory of the stages before, so the encoder gets a small cache.
    """
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), cached_words=40_000)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark texts", drop_benchmark_texts),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES:
        docs = reliable(stage(spark, docs, tables_dir), "pipeline")
    return docs
