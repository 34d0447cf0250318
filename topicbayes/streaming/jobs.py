"""Streaming classification and counting.

Every stream reads a table's files with a declared schema, keeps its
progress in a checkpoint folder and writes through ``foreachBatch`` into a
keyed table whose merge skips batches already committed.  Stopping and
restarting a stream therefore neither loses nor repeats rows.  The model is
trained once as a batch job and joined to each micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicbayes.functions.text import clean_text, drop_stopword_tokens, tokenize
from topicbayes.operators.model import Model
from topicbayes.operators.scoring import best_labels, score_documents
from topicbayes.sources.tables import stream_table
from topicbayes.streaming.keyed_table import KeyedTable

PREDICTION_COLUMNS = ["article_id", "revision", "received_at", "published_at", "feed_id", "label"]


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session names a state store.

    Deduplication without a lateness bound remembers every key it has seen;
    the default in-memory store would hold all of them on the executors' heap.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def predictions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Predictions keyed by article; the highest revision wins."""
    return KeyedTable(spark, path, ["article_id"], ["revision"])


def classify_rows(rows: DataFrame, model: Model, stage1: Sequence[str]) -> DataFrame:
    """Label each article's highest revision among ``rows`` (incoming article rows)."""
    distinct = rows.dropDuplicates(["article_id", "revision"])
    cleaned = distinct.select(
        "article_id", "revision", "received_at", "published_at", "feed_id", clean_text("body", stage1).alias("text")
    )
    latest = cleaned.groupBy("article_id").agg(
        F.max_by(F.struct("revision", "received_at", "published_at", "feed_id", "text"), "revision").alias("r")
    ).select("article_id", "r.*")
    tokens = latest.select("article_id", tokenize(F.col("text")).alias("tokens"))
    labels = best_labels(score_documents(tokens, model, "article_id"), model.classes, "article_id")
    return latest.drop("text").join(labels.select("article_id", "label"), "article_id")


def run_classification_stream(spark: SparkSession, source: str, model: Model, stage1: Sequence[str],
                              table: KeyedTable, checkpoint: str, max_lateness_hours: float | None = None,
                              max_files_per_trigger: int | None = None) -> None:
    """Consume everything available from ``source`` and upsert predictions into ``table``.

    Repeated (article, revision) deliveries are dropped by the stream's
    deduplication state.  With ``max_lateness_hours`` a row counts only if it
    arrived within that many hours of publication, and a watermark on
    ``published_at`` bounds that state.
    """
    stream = stream_table(spark, source, "incoming_articles", max_files_per_trigger)
    if max_lateness_hours is None:
        # Without a lateness bound every (article, revision) seen is remembered.
        use_disk_state(spark)
        deduplicated = stream.dropDuplicates(["article_id", "revision"])
    else:
        limit = F.expr(f"INTERVAL {int(max_lateness_hours * 3600)} SECONDS")
        on_time = stream.where(F.col("received_at") <= F.col("published_at") + limit)
        deduplicated = on_time.withWatermark(
            "published_at", f"{int(max_lateness_hours * 3600)} seconds"
        ).dropDuplicatesWithinWatermark(["article_id", "revision"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(classify_rows(batch, model, stage1), batch_id)

    query = (
        deduplicated.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def hourly_class_volume(predictions: DataFrame) -> DataFrame:
    """Distinct articles per publication hour (UTC) and label."""
    # Hours are cut on epoch seconds, so the windows are UTC hours in any session time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("published_at")) / 3600) * 3600)
    return predictions.groupBy(hour.alias("window_start"), "label").agg(
        F.count_distinct("article_id").alias("articles")
    )


def run_term_count_stream(spark: SparkSession, source: str, current_lines: DataFrame, classes: Sequence[str],
                          stop_words, table: KeyedTable, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Maintain class term counts from articles read as a stream.

    Articles are deduplicated by id across the whole stream (the state store
    remembers every id, so a copy is ignored however late it comes).  Each
    new article meets its current label line through a stream-static join,
    and a streaming aggregation keeps the running count of every (class,
    word); each micro-batch upserts the counts it changed.
    """
    use_disk_state(spark)
    stream = stream_table(spark, source, "articles", max_files_per_trigger)
    first_copies = stream.dropDuplicates(["article_id"])
    classes_of_line = current_lines.select(
        "batch_id", "line_no",
        F.array_distinct(F.filter(
            F.transform(F.split(F.coalesce("codes", F.lit("")), ",", -1), lambda c: F.btrim(c, F.lit(" \t\n\x0b\x0c\r"))),
            lambda c: c.isin(list(classes)),
        )).alias("classes"),
    )
    labelled = first_copies.join(classes_of_line, ["batch_id", "line_no"], "inner").where(F.size("classes") > 0)
    tokens = labelled.select(
        F.explode("classes").alias("label"),
        drop_stopword_tokens(tokenize(clean_text("body", stop_words.stage1)), stop_words.stage2).alias("tokens"),
    )
    counts = tokens.select("label", F.explode("tokens").alias("word")).groupBy("label", "word").agg(
        F.count(F.lit(1)).alias("freq")
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn("batch_order", F.lit(batch_id)), batch_id)

    query = (
        counts.writeStream.outputMode("update").foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Running class term counts keyed by (label, word); the latest batch wins."""
    return KeyedTable(spark, path, ["label", "word"], ["batch_order"])
