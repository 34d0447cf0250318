"""Train-and-classify over any document table: ids, text and class memberships.

The topic jobs read articles and label lines; this module serves tables
that already pair each document with its classes, such as a corpus with a
language or quality column.  Training and held-out documents are passed in
separately, so the caller decides how to split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicbayes.operators.documents import document_tokens
from topicbayes.operators.scoring import best_labels, score_documents
from topicbayes.operators.training import membership_array, train


def train_and_label(training: DataFrame, memberships: DataFrame, held_out: DataFrame, classes: Sequence[str],
                    stage1: Sequence[str], stage2: Sequence[str], id_col: str = "doc_id",
                    text_col: str = "text", match: str = "token") -> DataFrame:
    """Train on ``training`` (id, text) with ``memberships`` (id, label) and label ``held_out`` (id, text).

    Every training document counts toward N and V; only those with a
    membership row add to class counts.  Returns (id, label) per held-out
    document.
    """
    train_tokens = document_tokens(training, stage1, id_col, text_col)
    doc_classes = membership_array(
        memberships.where(F.col("label").isin(list(classes))), id_col
    )
    model = train(train_tokens, doc_classes, classes, stage2, id_col=id_col, match=match)
    test_tokens = document_tokens(held_out, stage1, id_col, text_col)
    return best_labels(score_documents(test_tokens, model, id_col), classes, id_col).select(id_col, "label")
