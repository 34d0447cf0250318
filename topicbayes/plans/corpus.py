"""The news corpus: stored tables wired into documents, labels and models.

One ``NewsCorpus`` per job.  It reads every table with its declared schema
and builds each derived table lazily, so Catalyst sees one plan per result
and prunes what a job does not use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from topicbayes.classes import TOPIC_CLASSES
from topicbayes.operators import documents as docs_ops
from topicbayes.operators import labels as label_ops
from topicbayes.operators.model import Model, TrainedModel
from topicbayes.operators.scoring import best_labels, score_documents
from topicbayes.operators.training import train
from topicbayes.sources import model_files
from topicbayes.sources.stopwords import StopWords, collect_stopwords
from topicbayes.sources.tables import read_table
from topicbayes.session import fresh_path


class NewsCorpus:
    def __init__(self, spark: SparkSession, tables_dir: str, classes: tuple[str, ...] = TOPIC_CLASSES):
        self.spark = spark
        self.tables_dir = tables_dir
        self.classes = classes

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def articles(self) -> DataFrame:
        return self.table("articles")

    @cached_property
    def topic_lines(self) -> DataFrame:
        return self.table("topic_lines")

    @cached_property
    def incoming(self) -> DataFrame:
        return self.table("incoming_articles")

    @cached_property
    def stop_words(self) -> StopWords:
        return collect_stopwords(self.table("stop_lists"))

    def positions(self, articles: DataFrame | None = None) -> DataFrame:
        return docs_ops.document_positions(self.articles if articles is None else articles)

    def tokens(self, articles: DataFrame | None = None) -> DataFrame:
        return docs_ops.document_tokens(self.articles if articles is None else articles, self.stop_words.stage1)

    def current_lines(self) -> DataFrame:
        return label_ops.current_label_lines(self.topic_lines)

    def labelled(self, articles: DataFrame | None = None) -> DataFrame:
        return label_ops.attach_labels(self.positions(articles), self.current_lines())

    def doc_classes(self, articles: DataFrame | None = None) -> DataFrame:
        return label_ops.document_classes(self.labelled(articles), self.classes)

    def train(self, match: str = "token", articles: DataFrame | None = None) -> TrainedModel:
        return train(
            self.tokens(articles), self.doc_classes(articles), self.classes, self.stop_words.stage2,
            id_col="article_id", match=match,
        )

    def incoming_tokens(self) -> DataFrame:
        return docs_ops.latest_revision_tokens(self.incoming, self.stop_words.stage1)

    def scores(self, model: Model, tokens: DataFrame | None = None) -> DataFrame:
        return score_documents(self.incoming_tokens() if tokens is None else tokens, model, "article_id")

    def predictions(self, model: Model, tokens: DataFrame | None = None) -> DataFrame:
        """Labels of all incoming articles, or of those whose tokens are given."""
        return best_labels(self.scores(model, tokens), model.classes, "article_id")

    def save_model(self, model: Model, name: str = "model") -> str:
        """Write the likelihood and prior files into a fresh folder and return it."""
        folder = fresh_path(self.spark, name)
        model_files.write_likelihoods(model, f"{folder}/likelihoods")
        model_files.write_priors(self.spark, model.log_priors, f"{folder}/priors")
        return folder

    def save_predictions(self, predictions: DataFrame, name: str = "predictions") -> DataFrame:
        return model_files.write_predictions(predictions, fresh_path(self.spark, name), "article_id")

