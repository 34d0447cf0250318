"""Jobs that count terms and train, inspect and save the topic model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicbayes.operators import counts as count_ops
from topicbayes.operators import documents as docs_ops
from topicbayes.operators.model import model_from_counts
from topicbayes.operators.sketches import approx_vocabulary_size as estimate_vocabulary_size
from topicbayes.operators.sketches import frequent_terms
from topicbayes.plans.corpus import NewsCorpus
from topicbayes.session import fresh_path, reliable
from topicbayes.sources import model_files


def document_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = NewsCorpus(spark, tables_dir)
    return corpus.articles.agg(F.count_distinct("article_id").alias("documents"))


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = NewsCorpus(spark, tables_dir)
    return count_ops.vocabulary(corpus.tokens(), corpus.stop_words.stage2)


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_vocabulary(spark, tables_dir).agg(F.count(F.lit(1)).alias("words"))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of |V|, fed straight from the token stream without a distinct."""
    corpus = NewsCorpus(spark, tables_dir)
    from topicbayes.functions.text import drop_stopword_tokens

    words = corpus.tokens().select(
        F.explode(drop_stopword_tokens(F.col("tokens"), corpus.stop_words.stage2)).alias("word")
    )
    return estimate_vocabulary_size(words)


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = NewsCorpus(spark, tables_dir)
    return count_ops.term_frequencies(corpus.tokens(), corpus.stop_words.stage2)


def match_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = NewsCorpus(spark, tables_dir)
    tokens = reliable(corpus.tokens().select(F.explode("tokens").alias("token")).distinct(), "distinct-tokens")
    return count_ops.match_substrings(tokens, count_ops.words_of(tokens, corpus.stop_words.stage2))


def substring_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = NewsCorpus(spark, tables_dir)
    return count_ops.substring_term_frequencies(corpus.tokens(), corpus.stop_words.stage2)


def _word_counts(corpus: NewsCorpus) -> DataFrame:
    return count_ops.word_class_counts(corpus.tokens(), corpus.doc_classes(), corpus.classes,
                                       corpus.stop_words.stage2)


def class_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = NewsCorpus(spark, tables_dir)
    return count_ops.class_term_counts_long(_word_counts(corpus), corpus.classes)


def class_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = NewsCorpus(spark, tables_dir)
    columns = count_ops.count_columns(corpus.classes)
    sums = _word_counts(corpus).agg(*[F.sum(n).alias(n) for n in columns])
    entries = F.array(*[
        F.struct(F.lit(c).alias("label"), F.lit(i + 1).alias("class_rank"),
                 F.coalesce(F.col(n), F.lit(0)).cast("long").alias("total"))
        for i, (c, n) in enumerate(zip(corpus.classes, columns))
    ])
    return sums.select(F.explode(entries).alias("e")).select("e.label", "e.class_rank", "e.total")


def class_document_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = NewsCorpus(spark, tables_dir)
    members = corpus.doc_classes()
    sums = members.agg(*[
        F.sum(F.array_contains("classes", c).cast("long")).alias(f"c{i}") for i, c in enumerate(corpus.classes)
    ])
    entries = F.array(*[
        F.struct(F.lit(c).alias("label"), F.lit(i + 1).alias("class_rank"),
                 F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("long").alias("documents"))
        for i, c in enumerate(corpus.classes)
    ])
    return sums.select(F.explode(entries).alias("e")).select("e.label", "e.class_rank", "e.documents")


def complete_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of V with every class; a missing count is 0."""
    corpus = NewsCorpus(spark, tables_dir)
    counts = _word_counts(corpus)
    entries = F.array(*[
        F.struct(F.lit(c).alias("label"), F.col(n).alias("freq"))
        for c, n in zip(corpus.classes, count_ops.count_columns(corpus.classes))
    ])
    return counts.select("word", F.explode(entries).alias("e")).select("word", "e.label", "e.freq")


def _shard_counts(corpus: NewsCorpus) -> DataFrame:
    """Class term counts of the two position halves, side by side: shard, word and one count per class.

    Every document is tagged with its shard and read once.
    """
    numbered = docs_ops.number_documents(corpus.positions(), ["batch_id", "line_no", "article_id"])
    half = numbered.count() // 2
    shards = numbered.select("article_id", F.when(F.col("doc_no") <= half, 1).otherwise(2).alias("shard"))
    tokens = corpus.tokens().join(shards, "article_id")
    return count_ops.word_class_counts(tokens, corpus.doc_classes(), corpus.classes, corpus.stop_words.stage2, by=["shard"])


def merge_shard_counts(shards: DataFrame, classes) -> DataFrame:
    """The counts of all shards summed per word; the words of all shards together are V."""
    return shards.groupBy("word").agg(*[F.sum(n).alias(n) for n in count_ops.count_columns(classes)])


def merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = NewsCorpus(spark, tables_dir)
    return count_ops.class_term_counts_long(merge_shard_counts(_shard_counts(corpus), corpus.classes), corpus.classes)


def _save(corpus: NewsCorpus, model) -> None:
    corpus.save_model(model)


def train_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train with token counting, write the model files, return one row per word and class."""
    corpus = NewsCorpus(spark, tables_dir)
    model = corpus.train("token")
    _save(corpus, model)
    return model.rows()


def train_model_substring(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = NewsCorpus(spark, tables_dir)
    model = corpus.train("substring")
    _save(corpus, model)
    return model.rows()


def train_sharded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts from two shards kept as tables and merged; V, N and N(c) from all documents."""
    corpus = NewsCorpus(spark, tables_dir)
    merged = merge_shard_counts(reliable(_shard_counts(corpus), "shard-counts"), corpus.classes)
    n_docs, class_docs = count_ops.document_statistics(corpus.positions(), corpus.doc_classes(), corpus.classes)
    model = model_from_counts(merged, corpus.classes, n_docs, class_docs)
    _save(corpus, model)
    return model.rows()


def log_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = NewsCorpus(spark, tables_dir).train("token")
    return model.likelihoods().select("word", "label", "log_likelihood")


def log_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = NewsCorpus(spark, tables_dir)
    n_docs, class_docs = count_ops.document_statistics(corpus.positions(), corpus.doc_classes(), corpus.classes)
    if n_docs == 0:
        raise ValueError("cannot compute priors: there are no training documents")
    from topicbayes.operators.model import log_prior

    rows = [(c, i + 1, log_prior(d, n_docs)) for i, (c, d) in enumerate(zip(corpus.classes, class_docs))]
    return spark.createDataFrame(rows, "label string, class_rank int, log_prior double")


def likelihood_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return NewsCorpus(spark, tables_dir).train("token").wide()


def write_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = NewsCorpus(spark, tables_dir)
    return model_files.write_likelihoods(corpus.train("token"), fresh_path(spark, "likelihoods"))


def write_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = log_priors(spark, tables_dir).orderBy("class_rank").collect()
    return model_files.write_priors(spark, [r["log_prior"] for r in rows], fresh_path(spark, "priors"))


def top_terms_per_class(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent words of each class; the window limit is applied per partition first."""
    rows = NewsCorpus(spark, tables_dir).train("token").rows()
    order = Window.partitionBy("label").orderBy(F.desc("freq"), F.asc("word"))
    ranked = rows.select("label", F.row_number().over(order).alias("rank"), "word", "freq", "log_likelihood")
    return ranked.where(F.col("rank") <= k)


def approx_frequent_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class, the words above 0.1% of the class's tokens, with counts within 0.05%."""
    corpus = NewsCorpus(spark, tables_dir)
    tokens = docs_ops.vocabulary_tokens(corpus.tokens(), corpus.stop_words.stage2)
    labelled = tokens.join(corpus.doc_classes(), "article_id").select(F.explode("classes").alias("label"), "tokens")
    per_class = labelled.select("label", F.explode("tokens").alias("word"))
    return frequent_terms(per_class, corpus.classes, support=0.001, error=0.0005)
