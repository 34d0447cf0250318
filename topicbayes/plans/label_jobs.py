"""Jobs over label lines and their pairing with documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicbayes.operators import documents as docs_ops
from topicbayes.operators import labels as label_ops
from topicbayes.plans.corpus import NewsCorpus
from topicbayes.session import fresh_path
from topicbayes.streaming.keyed_table import KeyedTable, utc_day


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_ops.read_labels(NewsCorpus(spark, tables_dir).topic_lines)


def apply_label_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current label table: deliveries upserted by position, the latest delivery winning.

    Deliveries are merged in batches by UTC delivery date into a table keyed by
    (batch_id, line_no) and ranked by ``delivered_at``.  Replaying a batch is
    skipped, and since the rank decides, the arrival order of deliveries does
    not matter.
    """
    corpus = NewsCorpus(spark, tables_dir)
    table = KeyedTable(spark, fresh_path(spark, "current-labels"), ["batch_id", "line_no"], ["delivered_at"])
    deliveries = corpus.topic_lines.dropDuplicates(["batch_id", "line_no", "delivered_at"])
    table.merge_batches(deliveries, utc_day(F.col("delivered_at")))
    current = table.current(["batch_id", "line_no", "codes", "delivered_at"])
    versions = table.committed_rows().groupBy("batch_id", "line_no").agg(
        F.count_distinct("delivered_at").alias("versions")
    )
    return current.join(versions, ["batch_id", "line_no"]).select(
        "batch_id", "line_no", "codes", "delivered_at", "versions"
    )


def parse_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_ops.parse_labels(NewsCorpus(spark, tables_dir).current_lines())


def attach_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return NewsCorpus(spark, tables_dir).labelled()


def label_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_ops.label_slots(NewsCorpus(spark, tables_dir).labelled())


def explode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_ops.explode_labels(NewsCorpus(spark, tables_dir).labelled())


def filter_by_class(spark: SparkSession, tables_dir: str, label: str = "ECAT") -> DataFrame:
    """Cleaned documents carrying one class (exact, after trimming)."""
    corpus = NewsCorpus(spark, tables_dir)
    members = label_ops.explode_labels(corpus.labelled()).where(F.col("label") == label)
    chosen = corpus.articles.join(members.select("article_id"), "article_id", "left_semi")
    return docs_ops.cleaned_documents(chosen, corpus.stop_words.stage1)


def label_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of current label lines; lines with no class or no document are quarantined."""
    corpus = NewsCorpus(spark, tables_dir)
    audit = label_ops.label_line_audit(corpus.current_lines(), corpus.positions(), corpus.classes)
    path = fresh_path(spark, "label-audit")
    audit.write.parquet(path)
    written = spark.read.parquet(path)
    written.where((F.col("classes") == 0) | ~F.col("has_article")).write.parquet(fresh_path(spark, "label-quarantine"))
    return written


def unpaired_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = NewsCorpus(spark, tables_dir)
    return label_ops.unpaired_positions(corpus.positions(), corpus.topic_lines)


def feed_class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per feed and class, with the feed's language; zero rows included."""
    corpus = NewsCorpus(spark, tables_dir)
    positions = corpus.positions()
    classes = list(corpus.classes)
    per_doc = positions.join(corpus.doc_classes(), "article_id", "left").select(
        "feed_id",
        *[F.array_contains(F.coalesce("classes", F.array().cast("array<string>")), c).cast("long").alias(f"c{i}")
          for i, c in enumerate(classes)],
    )
    per_feed = per_doc.groupBy("feed_id").agg(*[F.sum(f"c{i}").alias(f"c{i}") for i in range(len(classes))])
    entries = F.array(*[
        F.struct(F.lit(c).alias("label"), F.lit(i + 1).alias("rank"), F.col(f"c{i}").alias("documents"))
        for i, c in enumerate(classes)
    ])
    feeds = corpus.table("feeds").select("feed_id", "lang")
    return per_feed.join(feeds, "feed_id", "left").select(
        "feed_id", "lang", F.explode(entries).alias("e")
    ).select("feed_id", "lang", "e.label", "e.documents")
