"""Stop word lists.

Stop lists are stored as one row per list with pipe-separated entries and a
stage: stage 1 words are removed from the text while cleaning, stage 2 words
are kept in the text but never enter the vocabulary.  Rows with another stage
are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicbayes.functions.text import java_trim

@dataclass(frozen=True)
class StopWords:
    """The two stop lists as plain word tuples, in a stable order."""

    stage1: tuple[str, ...] = ()
    stage2: tuple[str, ...] = ()


def read_stopwords(stop_lists: DataFrame) -> DataFrame:
    """One row per distinct (word, stage): entries split on ``|``, trimmed, lower-cased."""
    pieces = stop_lists.where(F.col("stage").isin(1, 2)).select(
        F.explode(F.split(F.col("entries"), r"\|", -1)).alias("piece"), F.col("stage")
    )
    words = pieces.select(F.lower(java_trim(F.col("piece"))).alias("word"), F.col("stage"))
    return words.where(F.col("word") != "").distinct()


def collect_stopwords(stop_lists: DataFrame) -> StopWords:
    """Bring both lists to the driver; they become literal sets inside the cleaning expressions."""
    rows = read_stopwords(stop_lists).collect()
    stage1 = sorted(r["word"] for r in rows if r["stage"] == 1)
    stage2 = sorted(r["word"] for r in rows if r["stage"] == 2)
    return StopWords(tuple(stage1), tuple(stage2))
