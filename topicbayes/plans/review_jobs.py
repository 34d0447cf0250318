"""Jobs that help editors: what to review, why an article got its topic, which label lines look wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicbayes.functions.dates import utc_day
from topicbayes.operators.calibration import add_confidence, learn_steps
from topicbayes.operators.cross_validation import cut_into_folds, suspect_labels
from topicbayes.operators.documents import latest_revision_tokens
from topicbayes.operators.evaluation import actual_labels
from topicbayes.operators.scoring import explain_labels, runner_up_columns, score_documents
from topicbayes.operators.topic_shares import topic_shares
from topicbayes.plans.corpus import NewsCorpus
from topicbayes.session import reliable


def estimate_topic_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each incoming article belongs to each topic; the shares of an article sum to one."""
    corpus = NewsCorpus(spark, tables_dir)
    return topic_shares(corpus.incoming_tokens(), corpus.train(), "article_id")


def explain_predictions(spark: SparkSession, tables_dir: str, words: int = 5) -> DataFrame:
    """The words of each incoming article that most favoured its topic over the runner-up."""
    corpus = NewsCorpus(spark, tables_dir)
    return explain_labels(corpus.incoming_tokens(), corpus.train(), words, "article_id")


def find_suspect_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training articles whose topics a model trained without them rejects, with the place of their label line."""
    corpus = NewsCorpus(spark, tables_dir)
    folds = cut_into_folds(corpus.tokens(), corpus.doc_classes(), corpus.classes, corpus.stop_words.stage2, 5, "article_id")
    places = corpus.positions().select("article_id", "batch_id", "line_no")
    return suspect_labels(folds).join(places, "article_id").select("article_id", "batch_id", "line_no", "classes", "predicted", "margin")


def select_articles_for_review(spark: SparkSession, tables_dir: str, per_day: int = 10) -> DataFrame:
    """For every day, the unreviewed incoming articles whose topic is least certain.

    Reviewed articles are left out before any text is read.  Each task passes on only its own
    ``per_day`` least certain articles of a day, so no task sorts a whole day.
    """
    corpus = NewsCorpus(spark, tables_dir)
    open_articles = corpus.incoming.join(corpus.table("review_labels").select("article_id"), "article_id", "left_anti")
    received = open_articles.groupBy("article_id").agg(utc_day(F.max_by("received_at", "revision")).alias("day"))
    model = corpus.train()
    scores = score_documents(latest_revision_tokens(open_articles, corpus.stop_words.stage1), model, "article_id")
    label, runner_up, margin = runner_up_columns(model.classes)
    judged = scores.select("article_id", label.alias("label"), runner_up.alias("runner_up"), margin.alias("margin")).join(received, "article_id")
    least_certain = Window.partitionBy("day").orderBy("margin", "article_id")
    ranked = judged.select("day", F.row_number().over(least_certain).alias("rank"), "article_id", "label", "runner_up", "margin")
    return ranked.where(F.col("rank") <= per_day)


def calibrate_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each incoming article's topic is right, given its lead over the runner-up, learned from the editors' reviews."""
    corpus = NewsCorpus(spark, tables_dir)
    model = corpus.train()
    label, _, margin = runner_up_columns(model.classes)
    judged = reliable(corpus.scores(model).select("article_id", label.alias("label"), margin.alias("margin")), "margins")
    actual = actual_labels(corpus.table("review_labels"), corpus.classes)
    checked = judged.join(actual, "article_id").select("margin", (F.col("label") == F.col("actual")).alias("right"))
    return add_confidence(judged, learn_steps(checked))
