"""The multinomial Bayes model.

With V the vocabulary, N the number of training documents, N(c) the
documents carrying class c, n(w,c) the occurrences of word w in them and
T(c) the sum of n(w,c) over V:

    L(w,c) = ln((n(w,c) + a) / (T(c) + a |V|))    smoothing a, 1 by default
    P(c)   = ln(N(c) / N)                         -inf for an unseen class

A document with several classes counts fully for each, so the priors need
not sum to one.  The per-word table stays a distributed DataFrame; only the
per-class scalars (N, N(c), T(c), |V|) are brought to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicbayes.operators.counts import count_columns
from topicbayes.session import reliable

NEG_INF = float("-inf")


def likelihood_columns(classes: Sequence[str]) -> list[str]:
    return [f"l_{i}" for i in range(len(classes))]


def log_prior(class_docs: int, n_docs: int) -> float:
    return math.log(class_docs / n_docs) if class_docs > 0 else NEG_INF


@dataclass
class Model:
    """A model ready for scoring.

    ``table`` holds one row per vocabulary word: ``word`` and one
    log-likelihood column ``l_i`` per class, in class order.
    """

    classes: tuple[str, ...]
    table: DataFrame
    log_priors: tuple[float, ...]

    def likelihoods(self) -> DataFrame:
        """Long form: (word, label, class_rank, log_likelihood)."""
        entries = F.array(*[
            F.struct(F.lit(c).alias("label"), F.lit(i + 1).alias("class_rank"), F.col(l).alias("log_likelihood"))
            for i, (c, l) in enumerate(zip(self.classes, likelihood_columns(self.classes)))
        ])
        return self.table.select("word", F.explode(entries).alias("e")).select(
            "word", "e.label", "e.class_rank", "e.log_likelihood"
        )

    def priors(self) -> DataFrame:
        spark = self.table.sparkSession
        rows = [(c, i + 1, p) for i, (c, p) in enumerate(zip(self.classes, self.log_priors))]
        return spark.createDataFrame(rows, "label string, class_rank int, log_prior double")

    def wide(self) -> DataFrame:
        """(word, <class1>, <class2>, ...) with lower-case class names as columns."""
        return self.table.select(
            "word", *[F.col(l).alias(c.lower()) for c, l in zip(self.classes, likelihood_columns(self.classes))]
        )


@dataclass
class TrainedModel(Model):
    """A model with the counts it came from."""

    counts: DataFrame | None = None
    vocab_size: int = 0
    n_docs: int = 0
    class_docs: tuple[int, ...] = ()
    class_totals: tuple[int, ...] = ()

    def rows(self) -> DataFrame:
        """One row per word and class: word, label, class_rank, freq, log_likelihood, log_prior."""
        columns = count_columns(self.classes)
        ls = likelihood_columns(self.classes)
        entries = F.array(*[
            F.struct(
                F.lit(c).alias("label"),
                F.lit(i + 1).alias("class_rank"),
                F.col(n).alias("freq"),
                F.col(l).alias("log_likelihood"),
                F.lit(p).cast("double").alias("log_prior"),
            )
            for i, (c, n, l, p) in enumerate(zip(self.classes, columns, ls, self.log_priors))
        ])
        return self.counts.select("word", *ls, *columns).select("word", F.explode(entries).alias("e")).select(
            "word", "e.label", "e.class_rank", "e.freq", "e.log_likelihood", "e.log_prior"
        )


def _likelihood(count: Column, total: int, vocab_size: int, smoothing: float) -> Column:
    return F.ln((count + F.lit(smoothing)).cast("double") / F.lit(float(total + smoothing * vocab_size)))


def model_from_counts(counts: DataFrame, classes: Sequence[str], n_docs: int, class_docs: Sequence[int],
                      smoothing: float = 1.0) -> TrainedModel:
    """Derive likelihoods and priors from a wide count table (word, n_0, n_1, ...), N and N(c).

    The count table is written to the shared folder first: |V|, T(c), the
    likelihoods and any later scoring read it, and the written copy survives
    the loss of an executor.
    """
    classes = tuple(classes)
    columns = count_columns(classes)
    if n_docs <= 0:
        raise ValueError("cannot train a model: there are no training documents")
    counts = reliable(counts.select("word", *[F.col(n).cast("long").alias(n) for n in columns]), "counts")
    stats = counts.agg(F.count(F.lit(1)).alias("v"), *[F.sum(n).alias(n) for n in columns]).collect()[0]
    vocab_size = stats["v"]
    totals = tuple(int(stats[n] or 0) for n in columns)
    priors = tuple(log_prior(int(d), n_docs) for d in class_docs)
    table = counts.select(
        "word",
        *columns,
        *[_likelihood(F.col(n), t, vocab_size, smoothing).alias(l)
          for n, t, l in zip(columns, totals, likelihood_columns(classes))],
    )
    return TrainedModel(
        classes=classes,
        table=table,
        log_priors=priors,
        vocab_size=vocab_size,
        counts=table,
        n_docs=n_docs,
        class_docs=tuple(int(d) for d in class_docs),
        class_totals=totals,
    )
