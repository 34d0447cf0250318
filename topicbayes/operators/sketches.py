"""Approximate answers with stated error bounds.

* Vocabulary size: HyperLogLog++ through ``approx_count_distinct``.
* Frequent words per class: a frequent-items sketch through ``approx_top_k``.  Every
  task sums up its tokens in a sketch of bounded size, and only sketches are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the vocabulary size estimate: the error stays
# within 3% at well over three standard deviations.
VOCABULARY_RSD = 0.008


def approx_vocabulary_size(vocab_words: DataFrame, rsd: float = VOCABULARY_RSD) -> DataFrame:
    """One row: ``words_estimate`` from the (possibly repeated) vocabulary words."""
    return vocab_words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("words_estimate"))


def frequent_terms(occurrences: DataFrame, classes: Sequence[str], support: float = 0.001,
                   error: float = 0.0005) -> DataFrame:
    """Words with n(w,c) >= support * T(c), none below error * T(c), each count within error * T(c).

    ``occurrences`` has one row (label, word) per token of a document of that class.
    """
    if not 0 < error <= support / 2:
        raise ValueError("the error bound must be positive and at most half the support")
    # A sketch that tracks m items is off by at most 3.5 m-ths of all tokens: here a quarter of the error bound.
    tracked, listed = math.ceil(14 / error), math.ceil(1 / error)
    per_class = occurrences.where(F.col("label").isin(list(classes))).groupBy("label").agg(
        F.count("word").alias("total"), F.expr(f"approx_top_k(word, {listed}, {tracked})").alias("top")
    )
    found = per_class.select("label", "total", F.inline("top"))
    return found.where(F.col("count") >= F.lit((support + error) / 2) * F.col("total")).select(
        "label", F.col("item").alias("word"), F.col("count").cast("long").alias("freq_estimate")
    )
