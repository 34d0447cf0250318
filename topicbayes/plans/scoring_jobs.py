"""Jobs that score incoming articles, save predictions and evaluate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicbayes.operators import evaluation as eval_ops
from topicbayes.operators import scoring as score_ops
from topicbayes.operators.cross_validation import cross_validate
from topicbayes.operators.counts import vocabulary
from topicbayes.operators.model import Model
from topicbayes.operators.topic_codes import assign_codes, document_codes
from topicbayes.plans.corpus import NewsCorpus
from topicbayes.session import fresh_path, reliable
from topicbayes.sources import model_files


def _vocabulary_model(corpus: NewsCorpus) -> Model:
    """V as a lookup table with no likelihoods, for checking which tokens are known."""
    vocab = vocabulary(corpus.tokens(), corpus.stop_words.stage2).withColumn("l_0", F.lit(0.0))
    return Model(classes=("known",), table=reliable(vocab, "vocabulary"), log_priors=(0.0,))


def lookup_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = NewsCorpus(spark, tables_dir)
    return score_ops.lookup_tokens(corpus.incoming_tokens(), _vocabulary_model(corpus), "article_id")


def unknown_word_penalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown tokens per incoming article and the penalty each adds to every class."""
    corpus = NewsCorpus(spark, tables_dir)
    scores = score_ops.score_documents(corpus.incoming_tokens(), _vocabulary_model(corpus), "article_id")
    return scores.select(
        "article_id", "unknown_tokens",
        F.when(F.col("unknown_tokens") > 0,
               F.col("unknown_tokens").cast("double") * F.lit(score_ops.UNKNOWN_WORD_LOG_PROB))
        .otherwise(F.lit(0.0)).alias("penalty"),
    )


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = NewsCorpus(spark, tables_dir)
    model = corpus.train("token")
    return score_ops.scores_long(corpus.scores(model), model.classes)


def best_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = NewsCorpus(spark, tables_dir)
    return corpus.predictions(corpus.train("token")).select("article_id", "label", "tied")


def class_posteriors(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = NewsCorpus(spark, tables_dir)
    model = corpus.train("token")
    return score_ops.class_posteriors(corpus.scores(model), model.classes)


def _train_and_classify(spark: SparkSession, tables_dir: str, match: str) -> DataFrame:
    corpus = NewsCorpus(spark, tables_dir)
    model = corpus.train(match)
    corpus.save_model(model)
    predictions = reliable(corpus.predictions(model))
    corpus.save_predictions(predictions)
    return predictions.select("article_id", "label", "score")


def train_and_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train with token counting, save the model, classify and save the predictions."""
    return _train_and_classify(spark, tables_dir, "token")


def train_and_classify_substring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Substring-counted training, then exact-match scoring."""
    return _train_and_classify(spark, tables_dir, "substring")


def write_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = NewsCorpus(spark, tables_dir)
    predictions = corpus.predictions(corpus.train("token"))
    return corpus.save_predictions(predictions)


def read_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted likelihood lines in long form; rejected lines go to a quarantine table."""
    corpus = NewsCorpus(spark, tables_dir)
    lines = corpus.table("model_lines")
    model_files.quarantine_likelihood_lines(lines).write.parquet(fresh_path(spark, "model-quarantine"))
    wide = model_files.read_likelihoods(lines, corpus.classes)
    return model_files.likelihoods_long(wide, corpus.classes)


def read_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = NewsCorpus(spark, tables_dir)
    priors = model_files.read_priors(corpus.table("prior_lines"), corpus.classes)
    rows = [(c, i + 1, p) for i, (c, p) in enumerate(zip(corpus.classes, priors))]
    return spark.createDataFrame(rows, "label string, class_rank int, log_prior double")


def quarantine_model_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected likelihood lines with the reason, written to a quarantine table."""
    corpus = NewsCorpus(spark, tables_dir)
    path = fresh_path(spark, "model-quarantine")
    model_files.quarantine_likelihood_lines(corpus.table("model_lines")).write.parquet(path)
    return spark.read.parquet(path)


def classify_with_model_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify incoming articles with stored likelihood and prior lines."""
    corpus = NewsCorpus(spark, tables_dir)
    model = model_files.load_model(corpus.table("model_lines"), corpus.table("prior_lines"), corpus.classes,
                                   quarantine_path=fresh_path(spark, "model-quarantine"))
    predictions = reliable(corpus.predictions(model))
    corpus.save_predictions(predictions)
    return predictions.select("article_id", "label")


def _evaluated(corpus: NewsCorpus) -> tuple[DataFrame, DataFrame]:
    model = corpus.train("token")
    predictions = reliable(corpus.predictions(model))
    actual = eval_ops.actual_labels(corpus.table("review_labels"), corpus.classes)
    return predictions, actual


def evaluate_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = NewsCorpus(spark, tables_dir)
    predictions, actual = _evaluated(corpus)
    return eval_ops.confusion_matrix(predictions, actual, corpus.classes)


def class_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = NewsCorpus(spark, tables_dir)
    predictions, actual = _evaluated(corpus)
    return eval_ops.precision_recall(eval_ops.confusion_matrix(predictions, actual, corpus.classes), corpus.classes)


def accuracy_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = NewsCorpus(spark, tables_dir)
    predictions, actual = _evaluated(corpus)
    feeds = corpus.incoming.groupBy("article_id").agg(F.max_by("feed_id", "revision").alias("feed_id"))
    return eval_ops.accuracy_by_group(predictions, actual, feeds, "feed_id")


def feed_language_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The confusion matrix of each feed language, with every pair's share of its actual topic."""
    corpus = NewsCorpus(spark, tables_dir)
    predictions, actual = _evaluated(corpus)
    feeds = corpus.incoming.groupBy("article_id").agg(F.max_by("feed_id", "revision").alias("feed_id"))
    languages = feeds.join(corpus.table("feeds").select("feed_id", "lang"), "feed_id", "left").select("article_id", "lang")
    return eval_ops.confusion_by_group(predictions, actual, languages, "lang", corpus.classes)


def assign_topic_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All the topic codes, sub-codes included, that each incoming article should carry."""
    corpus = NewsCorpus(spark, tables_dir)
    codes = document_codes(corpus.labelled())
    return assign_codes(corpus.tokens(), codes, corpus.incoming_tokens(), corpus.stop_words.stage2)


def cross_validate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold accuracy by article_id modulo 5, all folds trained in one pass."""
    corpus = NewsCorpus(spark, tables_dir)
    return cross_validate(corpus.tokens(), corpus.doc_classes(), corpus.classes, corpus.stop_words.stage2,
                          folds=5, id_col="article_id")
