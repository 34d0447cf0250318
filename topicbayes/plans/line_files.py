"""Training and classification over plain line files.

``train_line_files`` reads a document file and a label file (line i labels
document i), trains a model and writes its likelihood and prior files.
``classify_line_files`` reads a document file and those two model files and
writes one prediction line per document.  Both write into folders that must
not exist yet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicbayes.classes import TOPIC_CLASSES
from topicbayes.operators.documents import document_tokens
from topicbayes.operators.labels import trim_code
from topicbayes.operators.model import TrainedModel
from topicbayes.operators.scoring import best_labels, score_documents
from topicbayes.operators.training import train
from topicbayes.sources import model_files
from topicbayes.sources.line_files import read_line_documents, read_line_labels
from topicbayes.sources.stopwords import StopWords


def train_line_files(spark: SparkSession, documents_path: str, labels_path: str, stop_words: StopWords,
                     output_dir: str, classes: Sequence[str] = TOPIC_CLASSES,
                     match: str = "token") -> TrainedModel:
    """Train from line files and write ``likelihoods`` and ``priors`` folders under ``output_dir``.

    Every document line counts toward N and V, labelled or not; label lines
    past the last document are ignored.
    """
    docs = read_line_documents(spark, documents_path)
    labels = read_line_labels(spark, labels_path)
    doc_classes = labels.select(
        "doc_id",
        F.array_distinct(F.filter(F.transform("labels", trim_code), lambda c: c.isin(list(classes)))).alias("classes"),
    ).join(docs.select("doc_id"), "doc_id", "left_semi")
    tokens = document_tokens(docs, stop_words.stage1, "doc_id", "text")
    model = train(tokens, doc_classes, classes, stop_words.stage2, id_col="doc_id", match=match)
    model_files.write_likelihoods(model, f"{output_dir.rstrip('/')}/likelihoods")
    model_files.write_priors(spark, model.log_priors, f"{output_dir.rstrip('/')}/priors")
    return model


def classify_line_files(spark: SparkSession, documents_path: str, likelihoods_path: str, priors_path: str,
                        stop_words: StopWords, output_path: str,
                        classes: Sequence[str] = TOPIC_CLASSES) -> DataFrame:
    """Label every document line with a stored model and write the prediction lines."""
    model = model_files.load_model(
        model_files.read_line_files(spark, likelihoods_path), model_files.read_line_files(spark, priors_path),
        classes,
    )
    docs = read_line_documents(spark, documents_path)
    tokens = document_tokens(docs, stop_words.stage1, "doc_id", "text")
    predictions = best_labels(score_documents(tokens, model, "doc_id"), classes, "doc_id")
    return model_files.write_predictions(predictions.select("doc_id", "label"), output_path, "doc_id")
