"""Streams, keyed upserts and stored count state: restarts and replays change nothing."""

import os

from pyspark.sql import functions as F

from topicbayes.operators.count_state import CountState
from topicbayes.plans import model_jobs, scoring_jobs, stream_jobs
from topicbayes.plans.corpus import NewsCorpus
from topicbayes.streaming import jobs as S
from topicbayes.streaming.keyed_table import KeyedTable


def test_keyed_table_skips_replayed_batches(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "t"), ["k"], ["rev"])
    first = spark.createDataFrame([(1, 0, "a"), (2, 0, "b")], "k long, rev int, v string")
    assert table.merge(first, 0)
    assert table.merge(spark.createDataFrame([(1, 1, "c"), (2, 0, "b")], "k long, rev int, v string"), 1)
    assert not table.merge(spark.createDataFrame([(1, 5, "zzz")], "k long, rev int, v string"), 1)
    assert sorted(table.current(["k", "rev", "v"]).collect()) == [(1, 1, "c"), (2, 0, "b")]


def test_keyed_table_ignores_an_uncommitted_batch(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "t"), ["k"], ["rev"])
    table.merge(spark.createDataFrame([(1, 0, "a")], "k long, rev int, v string"), 0)
    # A batch whose write finished but whose commit never happened, as after a crash.
    spark.createDataFrame([(1, 9, "partial")], "k long, rev int, v string").write.parquet(
        os.path.join(scratch, "t", "data", "merge_batch=1"))
    assert table.current(["k", "rev", "v"]).collect() == [(1, 0, "a")]
    assert table.merge(spark.createDataFrame([(1, 2, "retried")], "k long, rev int, v string"), 1)
    assert table.current(["k", "rev", "v"]).collect() == [(1, 2, "retried")]


def test_stream_restart_gives_the_same_result(spark, sf001, scratch):
    corpus = NewsCorpus(spark, sf001)
    model = corpus.train("token")
    incoming = corpus.incoming.withColumn("day", F.dayofmonth("received_at") % 3)
    source = os.path.join(scratch, "incoming")
    checkpoint = os.path.join(scratch, "checkpoint")
    table = S.predictions_table(spark, os.path.join(scratch, "predictions"))
    for part in range(3):
        incoming.where(F.col("day") == part).drop("day").write.parquet(os.path.join(source, f"part={part}"))
        S.run_classification_stream(spark, source + "/part=*", model, corpus.stop_words.stage1, table, checkpoint)
    got = sorted(table.current(["article_id", "revision", "label"]).collect())
    expected = sorted(stream_jobs.stream_classify_articles(spark, sf001).collect())
    assert got == expected
    labels = {r["article_id"]: r["label"] for r in scoring_jobs.train_and_classify(spark, sf001).collect()}
    assert {r["article_id"]: r["label"] for r in got} == labels


def test_term_count_stream_equals_batch_counts(spark, sf001):
    streamed = sorted(stream_jobs.stream_class_term_counts(spark, sf001).collect())
    assert streamed == sorted(model_jobs.class_term_counts(spark, sf001).collect())


def test_upserted_predictions_equal_batch_predictions(spark, sf001):
    upserted = {r["article_id"]: r["label"] for r in stream_jobs.upsert_predictions(spark, sf001).collect()}
    labels = {r["article_id"]: r["label"] for r in scoring_jobs.train_and_classify(spark, sf001).collect()}
    assert upserted == labels


def test_count_state_skips_a_merged_update(spark, scratch):
    state = CountState(spark, os.path.join(scratch, "state"), ("A", "B"))
    counts = spark.createDataFrame([("x", 1, 2), ("y", 0, 1)], "word string, n_0 long, n_1 long")
    assert state.merge("u1", counts, 3, [1, 2])
    assert state.merge("u2", counts, 3, [1, 2])
    assert not state.merge("u2", counts, 3, [1, 2])
    assert state.statistics() == (6, [2, 4])
    assert sorted(state.counts().collect()) == [("x", 2, 4), ("y", 0, 2)]


def test_every_row_gets_the_model_of_its_own_period(spark, sf001):
    refreshed = stream_jobs.stream_classify_with_model_refresh(spark, sf001)
    corpus = NewsCorpus(spark, sf001)
    received = corpus.incoming.groupBy("article_id", "revision").agg(F.min("received_at").alias("received_at"))
    got = refreshed.join(received, ["article_id", "revision"]).collect()
    cutoffs = sorted({r["model_cutoff"] for r in got if r["model_cutoff"]})
    assert len(got) == refreshed.count() and len(cutoffs) > 3
    assert all(r["model_cutoff"] is None or r["model_cutoff"] <= r["received_at"] for r in got)
    for cutoff in (cutoffs[0], cutoffs[-1]):
        model = corpus.train("token", articles=corpus.articles.where(F.col("ingested_at") < F.lit(cutoff)))
        expected = {r["article_id"]: r["label"] for r in corpus.predictions(model).collect()}
        rows = [r for r in got if r["model_cutoff"] == cutoff]
        assert rows and all(expected[r["article_id"]] == r["label"] for r in rows)


def test_merging_other_batches_does_not_publish_a_partial_one(spark, scratch):
    schema = "k long, rev int, v string, day string"
    table = KeyedTable(spark, os.path.join(scratch, "t"), ["k"], ["rev"])
    # A batch that a crash left half-written.
    spark.createDataFrame([(1, 0, "partial", "2026-01-02")], schema).write.parquet(
        os.path.join(scratch, "t", "data", "merge_batch=2026-01-02"))
    assert table.merge_batches(spark.createDataFrame([(5, 0, "a", "2026-01-01")], schema), F.col("day")) == ["2026-01-01"]
    assert table.current(["k", "v"]).collect() == [(5, "a")]
    both = spark.createDataFrame([(5, 9, "replayed", "2026-01-01"), (1, 0, "b", "2026-01-02"), (2, 0, "c", "2026-01-02")], schema)
    assert table.merge_batches(both, F.col("day")) == ["2026-01-02"]
    assert sorted(table.current(["k", "v"]).collect()) == [(1, "b"), (2, "c"), (5, "a")]


def test_term_count_stream_restarts_without_double_counting(spark, sf001, scratch):
    corpus = NewsCorpus(spark, sf001)
    articles = corpus.articles.withColumn("part", F.month("ingested_at") % 3)
    source = os.path.join(scratch, "articles")
    checkpoint = os.path.join(scratch, "checkpoint")
    table = S.counts_table(spark, os.path.join(scratch, "counts"))
    for part in range(3):
        rows = articles.where(F.col("part") == part).drop("part")
        if part == 2:
            # A late second delivery of articles that already arrived.
            rows = rows.unionByName(articles.where(F.col("part") == 0).drop("part").limit(25))
        rows.write.parquet(os.path.join(source, f"part={part}"))
        S.run_term_count_stream(spark, source + "/part=*", corpus.current_lines(), corpus.classes,
                                corpus.stop_words, table, checkpoint)
    got = sorted(table.current(["label", "word", "freq"]).where(F.col("freq") > 0).collect())
    assert got == sorted(model_jobs.class_term_counts(spark, sf001).collect())


def test_hours_and_cutoffs_do_not_depend_on_the_session_time_zone(spark, sf001):
    utc = sorted(stream_jobs.stream_hourly_class_volume(spark, sf001).collect())
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = stream_jobs.stream_hourly_class_volume(spark, sf001)
        as_epoch = sorted((r[0], r[1], r[2]) for r in shifted.select(
            F.unix_seconds("window_start"), "label", "articles").collect())
        updated = stream_jobs.incremental_model_update(spark, sf001).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    expected = sorted((int(r["window_start"].replace(tzinfo=__import__("datetime").timezone.utc).timestamp()),
                       r["label"], r["articles"]) for r in utc)
    assert as_epoch == expected
    assert updated == model_jobs.train_model(spark, sf001).count()
