"""Jobs that clean and read article text, one row per distinct article."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicbayes.functions import text as T
from topicbayes.operators import documents as docs_ops
from topicbayes.plans.corpus import NewsCorpus
from topicbayes.sources.stopwords import read_stopwords as parse_stop_lists


def _per_article(spark: SparkSession, tables_dir: str, rule: Callable[[Column], Column]) -> DataFrame:
    corpus = NewsCorpus(spark, tables_dir)
    return corpus.articles.select("article_id", rule(T.as_text("body")).alias("text")).dropDuplicates(["article_id"])


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower case, each run of ASCII whitespace collapsed to one space."""
    return _per_article(spark, tables_dir, T.normalize_text)


def strip_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_article(spark, tables_dir, T.strip_entities)


def strip_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_article(spark, tables_dir, T.strip_punctuation)


def drop_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_article(spark, tables_dir, T.drop_numbers)


def drop_short_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_article(spark, tables_dir, T.drop_short_words)


def split_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_article(spark, tables_dir, T.split_symbols)


def split_hyphens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_article(spark, tables_dir, T.split_hyphens)


def drop_digit_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_article(spark, tables_dir, T.drop_digit_words)


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage-1 stop words removed from the raw text, ignoring case."""
    stage1 = NewsCorpus(spark, tables_dir).stop_words.stage1
    return _per_article(spark, tables_dir, lambda c: T.remove_stopwords(c, stage1, fold_case=True))


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full nine-rule cleaning chain."""
    corpus = NewsCorpus(spark, tables_dir)
    return docs_ops.cleaned_documents(corpus.articles, corpus.stop_words.stage1)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return NewsCorpus(spark, tables_dir).tokens()


def vocabulary_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = NewsCorpus(spark, tables_dir)
    return docs_ops.vocabulary_tokens(corpus.tokens(), corpus.stop_words.stage2)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs_ops.read_documents(NewsCorpus(spark, tables_dir).articles)


def read_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_stop_lists(NewsCorpus(spark, tables_dir).table("stop_lists"))


def number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 1-based positions in (batch_id, line_no, article_id) order."""
    corpus = NewsCorpus(spark, tables_dir)
    return docs_ops.number_documents(corpus.positions(), ["batch_id", "line_no", "article_id"])


def slice_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first half of the corpus by position, with cleaned text."""
    corpus = NewsCorpus(spark, tables_dir)
    numbered = docs_ops.number_documents(corpus.positions(), ["batch_id", "line_no", "article_id"])
    n_docs = numbered.count()
    shard = slice_numbered(numbered, 1, n_docs // 2)
    chosen = corpus.articles.join(shard, "article_id", "left_semi")
    cleaned = docs_ops.cleaned_documents(chosen, corpus.stop_words.stage1)
    return shard.join(cleaned, "article_id").select("article_id", "doc_no", "text")


def slice_numbered(numbered: DataFrame, lo: int, hi: int) -> DataFrame:
    """Documents whose position lies in [lo, hi]."""
    return numbered.where(F.col("doc_no").between(lo, hi))
