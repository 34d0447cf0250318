"""The subpackage's jobs over a folder of tables, one function per job."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicbayes.llm import (
    contamination,
    language,
    near_duplicates,
    packing,
    personal_data,
    repeated_lines,
    repeats,
    resampling,
    token_counts,
    urls,
    vector_codes,
)
from topicbayes.session import reliable
from topicbayes.sources.tables import table_path

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens, with a checksum of its ids."""
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=2, capacity=1024)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 1024)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the other quarter is marked as held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predicted_language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES).drop("url")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048."""
    counted = token_counts.count_tokens(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, and all spans."""
    return personal_data.describe_personal_data(personal_data.find_personal_data(_table(spark, tables_dir, "documents")))


def find_benchmark_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from how many items."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), contamination.item_digest(F.col("items")).alias("items_sha256"),
        "contaminated", F.size("near_items").cast("long").alias("n_near_items"),
    )


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the documents that occur earlier in the corpus."""
    return repeats.find_repeats(_table(spark, tables_dir, "documents"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 hundredths of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), words=3, percent=85)


def drop_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses because another document has them, and a digest of what is left."""
    left = repeated_lines.drop_repeated_lines(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def draw_benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn the likelier the more their words and word pairs resemble benchmark texts."""
    return resampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An eight-byte code for every embedding, how far it is off, and a digest of the codebooks."""
    vectors = _table(spark, tables_dir, "embeddings")
    codebooks = vector_codes.learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = vector_codes.add_label_error(reliable(vector_codes.encode(vectors, codebooks), "vector-codes"))
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
