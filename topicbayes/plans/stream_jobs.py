"""Jobs that keep results current as data arrives: streams, upserts and incremental training."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicbayes.operators.count_state import CountState
from topicbayes.operators.counts import document_statistics, word_class_counts
from topicbayes.operators.model import model_from_counts
from topicbayes.plans.corpus import NewsCorpus
from topicbayes.session import fresh_path, reliable
from topicbayes.sources.tables import stream_table, table_path
from topicbayes.streaming import jobs as stream_ops
from topicbayes.streaming.keyed_table import utc_day

# Articles ingested before this instant (2026-04-01 00:00 UTC) form the stored state;
# the rest is the update.
STATE_CUTOFF = datetime(2026, 4, 1, tzinfo=timezone.utc)


def stream_classify_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify incoming articles as a stream, upserting the newest revision's label per article."""
    corpus = NewsCorpus(spark, tables_dir)
    model = corpus.train("token")
    table = stream_ops.predictions_table(spark, fresh_path(spark, "stream-predictions"))
    stream_ops.run_classification_stream(
        spark, table_path(tables_dir, "incoming_articles"), model, corpus.stop_words.stage1,
        table, fresh_path(spark, "stream-checkpoint"),
    )
    return table.current(["article_id", "revision", "label"])


def stream_hourly_class_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per publication hour and predicted class; rows over six hours late are dropped."""
    corpus = NewsCorpus(spark, tables_dir)
    model = corpus.train("token")
    table = stream_ops.predictions_table(spark, fresh_path(spark, "stream-hourly"))
    stream_ops.run_classification_stream(
        spark, table_path(tables_dir, "incoming_articles"), model, corpus.stop_words.stage1,
        table, fresh_path(spark, "stream-checkpoint"), max_lateness_hours=6,
    )
    return stream_ops.hourly_class_volume(table.current(["article_id", "published_at", "label"]))


def stream_class_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class term counts maintained from the articles stream."""
    corpus = NewsCorpus(spark, tables_dir)
    table = stream_ops.counts_table(spark, fresh_path(spark, "stream-counts"))
    # The current label lines are joined to every micro-batch: written once,
    # they are not recomputed from all deliveries each time.
    current_lines = reliable(corpus.current_lines(), "current-labels")
    stream_ops.run_term_count_stream(
        spark, table_path(tables_dir, "articles"), current_lines, corpus.classes,
        corpus.stop_words, table, fresh_path(spark, "stream-checkpoint"),
    )
    return table.current(["label", "word", "freq"]).where(F.col("freq") > 0)


def stream_classify_with_model_refresh(spark: SparkSession, tables_dir: str,
                                       refresh_days: int = 28) -> DataFrame:
    """Classify the incoming stream while the model is retrained from newly ingested articles.

    Time is cut into periods of ``refresh_days``.  A row is labelled by the
    model of the period it was received in, which knows the articles ingested
    before that period and no later ones.  Counts are kept and each new period
    only adds its own articles.  Returns each article's newest revision with
    its label and the model's cutoff; both are NULL for rows received before
    any article could be learned from.
    """
    corpus = NewsCorpus(spark, tables_dir)
    doc_classes = corpus.doc_classes()
    state = CountState(spark, fresh_path(spark, "refresh-counts"), corpus.classes)
    table = stream_ops.predictions_table(spark, fresh_path(spark, "stream-refresh"))
    period = refresh_days * 86400
    models: dict = {}

    def advance(cutoff: int) -> None:
        """Add the articles ingested since the newest model and before ``cutoff``."""
        ingested = F.unix_seconds("ingested_at")
        fresh = corpus.articles.where(ingested < cutoff)
        if models:
            fresh = fresh.where(ingested >= max(models))
        n_docs, class_docs = document_statistics(corpus.positions(fresh), doc_classes, corpus.classes)
        if n_docs:
            counts = word_class_counts(corpus.tokens(fresh), doc_classes, corpus.classes, corpus.stop_words.stage2)
            state.merge(f"before-{cutoff}", counts, n_docs, class_docs)
        models[cutoff] = None
        if state.latest() is not None:
            models[cutoff] = model_from_counts(state.counts(), corpus.classes, *state.statistics())
            corpus.save_model(models[cutoff], f"model-{cutoff}")

    def merge(batch: DataFrame, batch_id: int) -> None:
        start = F.floor(F.unix_seconds("received_at") / period) * period
        timed = reliable(batch.withColumn("period", start), "refresh-batch")
        labelled = []
        for (cutoff,) in sorted(timed.select("period").distinct().collect()):
            if not models or cutoff > max(models):
                advance(cutoff)
            known = max((c for c in models if c <= cutoff), default=None)
            rows = timed.where(F.col("period") == cutoff)
            if known is not None and models[known] is not None:
                rows = stream_ops.classify_rows(rows, models[known], corpus.stop_words.stage1)
                seconds = F.lit(known)
            else:
                rows = rows.withColumn("label", F.lit(None).cast("string"))
                seconds = F.lit(None).cast("long")
            labelled.append(rows.select("article_id", "revision", "label", F.timestamp_seconds(seconds).alias("model_cutoff")))
        if labelled:
            table.merge(reduce(DataFrame.unionByName, labelled), batch_id)

    query = (
        stream_table(spark, table_path(tables_dir, "incoming_articles"), "incoming_articles")
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", fresh_path(spark, "stream-checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.current(["article_id", "revision", "label", "model_cutoff"])


def upsert_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions merged in daily batches of received_at; a higher revision replaces a lower one."""
    corpus = NewsCorpus(spark, tables_dir)
    model = corpus.train("token")
    table = stream_ops.predictions_table(spark, fresh_path(spark, "predictions-table"))
    rows = corpus.incoming.withColumn("day", utc_day(F.col("received_at")))
    # Classify every distinct (article, revision, day) row once; each day's rows form one batch.
    per_day = rows.dropDuplicates(["article_id", "revision", "day"])
    scored = _classify_by_day(per_day, model, corpus.stop_words.stage1)
    table.merge_batches(scored, F.date_format("day", "yyyy-MM-dd"))
    return table.current(["article_id", "revision", "received_at", "label"])


def _classify_by_day(rows: DataFrame, model, stage1) -> DataFrame:
    """Per day, the highest revision of each article received that day, with its label."""
    from topicbayes.functions.text import clean_text, tokenize
    from topicbayes.operators.scoring import best_labels, score_documents

    cleaned = rows.select("article_id", "day", "revision", "received_at", clean_text("body", stage1).alias("text"))
    latest = cleaned.groupBy("article_id", "day").agg(
        F.max_by(F.struct("revision", "received_at", "text"), "revision").alias("r")
    ).select("article_id", "day", "r.*")
    keyed = latest.select(F.concat_ws("/", F.col("article_id").cast("string"), F.col("day").cast("string")).alias("key"),
                          "article_id", "day", "revision", "received_at", tokenize(F.col("text")).alias("tokens"))
    labels = best_labels(score_documents(keyed.select("key", "tokens"), model, "key"), model.classes, "key")
    return keyed.drop("tokens").join(labels.select("key", "label"), "key").drop("key")


def incremental_model_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the counts of articles ingested before the cutoff, merge in the rest, re-derive the model."""
    corpus = NewsCorpus(spark, tables_dir)
    state = CountState(spark, fresh_path(spark, "count-state"), corpus.classes)
    cutoff = F.timestamp_seconds(F.lit(int(STATE_CUTOFF.timestamp())))
    parts = {
        "before-2026-04-01": corpus.articles.where(F.col("ingested_at") < cutoff),
        "from-2026-04-01": corpus.articles.where(F.col("ingested_at") >= cutoff),
    }
    doc_classes = corpus.doc_classes()
    for update_id, articles in parts.items():
        tokens = corpus.tokens(articles)
        counts = word_class_counts(tokens, doc_classes, corpus.classes, corpus.stop_words.stage2)
        n_docs, class_docs = document_statistics(corpus.positions(articles), doc_classes, corpus.classes)
        state.merge(update_id, counts, n_docs, class_docs)
    n_docs, class_docs = state.statistics()
    model = model_from_counts(state.counts(), corpus.classes, n_docs, class_docs)
    corpus.save_model(model)
    return model.rows()
