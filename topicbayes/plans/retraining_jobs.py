"""Jobs that decide how and when to train again, and whether a new model replaces the saved one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicbayes.functions.dates import utc_week
from topicbayes.operators import history
from topicbayes.operators.cross_validation import cut_into_folds, grid_accuracy, train_on_all_folds
from topicbayes.operators.evaluation import actual_labels, compare_predictions
from topicbayes.operators.semi_supervised import train_with_unlabelled
from topicbayes.plans.corpus import NewsCorpus
from topicbayes.session import fresh_path, reliable
from topicbayes.sources import model_files

SMOOTHINGS = (0.01, 0.1, 1.0, 10.0)
LEAST_DOCUMENTS = (1, 5, 20)
MODEL_AGES = (0, 4, 12)


def tune_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated accuracy for every smoothing and rarest allowed word; the best pair's model is trained and saved.

    Equally good pairs go by the rarer vocabulary, then by the stronger smoothing.
    """
    corpus = NewsCorpus(spark, tables_dir)
    folds = cut_into_folds(corpus.tokens(), corpus.doc_classes(), corpus.classes, corpus.stop_words.stage2, 5, "article_id")
    grid = reliable(grid_accuracy(folds, SMOOTHINGS, LEAST_DOCUMENTS), "tuning-grid")
    best = grid.orderBy(F.desc("correct"), F.desc("min_documents"), F.desc("smoothing")).first()
    corpus.save_model(train_on_all_folds(folds, best["smoothing"], best["min_documents"]))
    chosen = (F.col("smoothing") == best["smoothing"]) & (F.col("min_documents") == best["min_documents"])
    return grid.withColumn("chosen", chosen)


def _weekly_corpus(corpus: NewsCorpus) -> history.WeeklyCorpus:
    weeks = corpus.articles.groupBy("article_id").agg(utc_week(F.min("ingested_at")).alias("week"))
    return history.by_week(corpus.tokens(), corpus.doc_classes(), weeks, corpus.classes, corpus.stop_words.stage2)


def backtest_retraining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How accurately each week's new articles are classified by a fresh model and by older ones."""
    return history.backtest(_weekly_corpus(NewsCorpus(spark, tables_dir)), MODEL_AGES)


def model_drift_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each week's new articles change the twenty most frequent words of every class."""
    return history.weekly_drift(_weekly_corpus(NewsCorpus(spark, tables_dir)), 20)


def release_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compares a newly trained model with the saved one on reviewed articles; writes its files only if it is right more often."""
    corpus = NewsCorpus(spark, tables_dir)
    saved = model_files.load_model(corpus.table("model_lines"), corpus.table("prior_lines"), corpus.classes,
                                   quarantine_path=fresh_path(spark, "model-quarantine"))
    new = corpus.train()
    actual = actual_labels(corpus.table("review_labels"), corpus.classes)
    reviewed = corpus.incoming_tokens().join(actual.select("article_id"), "article_id", "left_semi")
    compared = reliable(compare_predictions(actual, corpus.predictions(saved, reviewed), corpus.predictions(new, reviewed), corpus.classes), "comparison")
    wins = compared.agg(F.sum("only_new_right") > F.sum("only_saved_right")).first()[0]
    if wins:
        corpus.save_model(new, "released-model")
    return compared.withColumn("released", F.lit(bool(wins)))


def train_with_unlabelled_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A model that also learns from articles without a topic, incoming ones included, by the topics they most probably have."""
    corpus = NewsCorpus(spark, tables_dir)
    model = train_with_unlabelled(corpus.tokens(), corpus.doc_classes(), corpus.classes, corpus.stop_words.stage2,
                                  more_tokens=[corpus.incoming_tokens()])
    corpus.save_model(model)
    priors = F.create_map(*[F.lit(x) for pair in zip(model.classes, model.log_priors) for x in pair])
    return model.likelihoods().select("word", "label", "log_likelihood", priors[F.col("label")].alias("log_prior"))
