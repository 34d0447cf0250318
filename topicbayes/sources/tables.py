"""The stored tables, read with declared schemas.

Each table is one Parquet dataset ``<name>.parquet`` inside a tables folder.
Declaring the schema keeps a job from depending on schema inference and lets
Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ARTICLES = _schema(
    ("article_id", LongType()),
    ("batch_id", LongType()),
    ("line_no", LongType()),
    ("feed_id", LongType()),
    ("published_at", TimestampType()),
    ("ingested_at", TimestampType()),
    ("body", StringType()),
)

TOPIC_LINES = _schema(
    ("batch_id", LongType()),
    ("line_no", LongType()),
    ("codes", StringType()),
    ("delivered_at", TimestampType()),
)

INCOMING_ARTICLES = _schema(
    ("article_id", LongType()),
    ("feed_id", LongType()),
    ("revision", IntegerType()),
    ("published_at", TimestampType()),
    ("received_at", TimestampType()),
    ("body", StringType()),
)

REVIEW_LABELS = _schema(
    ("article_id", LongType()),
    ("topic", StringType()),
    ("reviewer", StringType()),
    ("reviewed_at", TimestampType()),
)

FEEDS = _schema(
    ("feed_id", LongType()),
    ("feed_code", StringType()),
    ("title", StringType()),
    ("lang", StringType()),
    ("region", StringType()),
    ("opened_at", TimestampType()),
)

STOP_LISTS = _schema(
    ("list_key", StringType()),
    ("stage", IntegerType()),
    ("entries", StringType()),
)

SAVED_LINES = _schema(
    ("shard", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

DOCUMENTS = _schema(
    ("doc_id", LongType()),
    ("text", StringType()),
    ("lang", StringType()),
    ("source", StringType()),
    ("n_chars", LongType()),
)

LABELS = _schema(
    ("doc_id", LongType()),
    ("quality", IntegerType()),
    ("toxic", IntegerType()),
)

SCHEMAS: dict[str, StructType] = {
    "articles": ARTICLES,
    "topic_lines": TOPIC_LINES,
    "incoming_articles": INCOMING_ARTICLES,
    "review_labels": REVIEW_LABELS,
    "feeds": FEEDS,
    "stop_lists": STOP_LISTS,
    "model_lines": SAVED_LINES,
    "prior_lines": SAVED_LINES,
    "documents": DOCUMENTS,
    "labels": LABELS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of files.

    ``source`` is a folder that new Parquet files land in, or one file.  A
    single file is addressed through a glob, which the file stream source needs
    to treat it as a listing rather than a partition root.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = source.rstrip("/")
    if path.endswith(".parquet"):
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)
