"""Training: from document tokens and class memberships to a model.

``match="token"`` counts a word where a token equals it (the textbook
multinomial model).  ``match="substring"`` counts a word in every token that
contains it, each token at most once per word; scoring always matches whole
tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicbayes.operators.counts import document_statistics, substring_word_class_counts, word_class_counts
from topicbayes.operators.model import TrainedModel, model_from_counts

MATCH_MODES = ("token", "substring")


def train(tokens: DataFrame, doc_classes: DataFrame, classes: Sequence[str], stage2: Sequence[str],
          id_col: str = "article_id", match: str = "token") -> TrainedModel:
    """Train from (id, tokens) and (id, classes) tables.

    ``tokens`` holds every training document once, labelled or not, and so
    defines N; ``doc_classes`` the class array of each labelled one.  N and
    N(c) take a small job of their own, which reads no text.
    """
    if match not in MATCH_MODES:
        raise ValueError(f"match must be one of {MATCH_MODES}")
    count = word_class_counts if match == "token" else substring_word_class_counts
    n_docs, class_docs = document_statistics(tokens, doc_classes, classes, id_col)
    return model_from_counts(count(tokens, doc_classes, classes, stage2, id_col), classes, n_docs, class_docs)


def membership_array(memberships: DataFrame, id_col: str, label_col: str = "label") -> DataFrame:
    """(id, classes) from one row per document and class."""
    return memberships.groupBy(id_col).agg(F.array_distinct(F.collect_set(label_col)).alias("classes"))
