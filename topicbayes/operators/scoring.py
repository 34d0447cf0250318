"""Scoring documents against a model.

S(d,c) = P(c) + the sum over token occurrences t of d of L(t,c) when t is a
vocabulary word, else ln(1e-10).  The label is the class with the largest
score rounded to 6 decimals; among equal scores the earliest class in class
order wins, and when every score is -inf the first class does.

Token occurrences are first counted per (document, word); documents arrive
partitioned by id, so that needs no shuffle.  The counted occurrences are
joined to the model by word.  Adaptive execution picks the join by measured
size: a small model is broadcast, and under a large one the partitions of
words that most documents contain are split.  Known terms are summed as
decimals, which makes scores independent of partitioning and summation order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicbayes.operators.model import NEG_INF, Model, likelihood_columns
from topicbayes.session import reliable

# The log-probability every unknown token adds to every class.
UNKNOWN_WORD_LOG_PROB = math.log(1e-10)
# Partial sums of known terms are exact decimals with this many places.
SUM_TYPE = "decimal(38,18)"


def token_occurrences(tokens: DataFrame, id_col: str) -> DataFrame:
    """(id, word, n): occurrences per document and token; a document without tokens keeps one NULL row."""
    exploded = tokens.select(id_col, F.explode_outer("tokens").alias("word"))
    return exploded.groupBy(id_col, "word").agg(F.count("word").alias("n"))


def lookup_join(occurrences: DataFrame, model: Model) -> DataFrame:
    """Left join of rows with a ``word`` to the model's likelihood columns by exact word."""
    return occurrences.join(model.table.select("word", *likelihood_columns(model.classes)), "word", "left")


def lookup_tokens(tokens: DataFrame, model: Model, id_col: str = "article_id") -> DataFrame:
    """One row per token occurrence: id, 1-based pos, token, known."""
    occ = tokens.select(id_col, F.posexplode("tokens").alias("pos", "word"))
    first = likelihood_columns(model.classes)[0]
    joined = lookup_join(occ, model)
    return joined.select(
        id_col, (F.col("pos") + 1).alias("pos"), F.col("word").alias("token"), F.col(first).isNotNull().alias("known")
    )


def aggregate_scores(joined: DataFrame, keys: Sequence[str], likelihoods: Sequence[Column],
                     priors: Sequence[Column], sum_type: str = SUM_TYPE) -> DataFrame:
    """Sum joined (word, n, likelihood...) rows into wide scores per key.

    ``likelihoods`` are per-row columns, NULL for a word the model does not
    know; ``priors`` are columns over the keys.  The result holds the keys,
    ``unknown_tokens`` and one unrounded score ``s_i`` per class.  Summing as
    ``double`` takes a fraction of the time, but the last digits of a score then
    depend on the order of its words.
    """
    n = F.col("n")
    known = likelihoods[0].isNotNull()
    aggs = [F.sum(F.when(F.col("word").isNotNull() & ~known, n).otherwise(F.lit(0))).alias("unknown_tokens")]
    for i, l in enumerate(likelihoods):
        finite = known & (l != F.lit(NEG_INF))
        aggs.append(F.sum(F.when(finite, (n * l).cast(sum_type)).otherwise(F.lit(0).cast(sum_type))).alias(f"k_{i}"))
        aggs.append(F.max(known & (l == F.lit(NEG_INF))).alias(f"x_{i}"))
    summed = joined.groupBy(*keys).agg(*aggs)
    penalty = F.col("unknown_tokens").cast("double") * F.lit(UNKNOWN_WORD_LOG_PROB)
    scores = []
    for i, prior in enumerate(priors):
        value = F.col(f"k_{i}").cast("double") + penalty + prior
        scores.append(
            F.when(F.col(f"x_{i}") | (prior == F.lit(NEG_INF)), F.lit(NEG_INF)).otherwise(value).alias(f"s_{i}")
        )
    return summed.select(*keys, F.col("unknown_tokens").cast("long").alias("unknown_tokens"), *scores)


def score_documents(tokens: DataFrame, model: Model, id_col: str = "article_id") -> DataFrame:
    """Wide scores: id, unknown_tokens and one unrounded score ``s_i`` per class."""
    joined = lookup_join(token_occurrences(tokens, id_col), model)
    likelihoods = [F.col(l) for l in likelihood_columns(model.classes)]
    priors = [F.lit(float(p)) for p in model.log_priors]
    return aggregate_scores(joined, [id_col], likelihoods, priors)


def score_columns(classes: Sequence[str]) -> list[str]:
    return [f"s_{i}" for i in range(len(classes))]


def best_label_columns(classes: Sequence[str]) -> tuple[Column, Column, Column]:
    """(label, rounded winning score, tied) from the wide ``s_i`` columns."""
    rounded = [F.round(F.col(s), 6) for s in score_columns(classes)]
    top = F.greatest(*rounded) if len(rounded) > 1 else rounded[0]
    label = F.coalesce(*[F.when(r == top, F.lit(c)) for r, c in zip(rounded, classes)])
    ties = sum(F.when(r == top, F.lit(1)).otherwise(F.lit(0)) for r in rounded)
    return label, top, ties > 1


def runner_up_columns(classes: Sequence[str]) -> tuple[Column, Column, Column]:
    """(label, runner-up, margin) from the wide ``s_i`` columns.

    The runner-up is the best label among the other classes.  The margin is the difference of
    their scores, rounded to 6 decimals: infinite if only the runner-up scores -inf, 0 if both do.
    """
    label, _, _ = best_label_columns(classes)
    columns = score_columns(classes)
    others = [F.when(label != c, F.round(F.col(s), 6)) for s, c in zip(columns, classes)]
    second = F.greatest(*others)
    runner_up = F.coalesce(*[F.when(r == second, F.lit(c)) for r, c in zip(others, classes)])
    top, next_best = (F.coalesce(*[F.when(chosen == c, F.col(s)) for s, c in zip(columns, classes)]) for chosen in (label, runner_up))
    margin = F.when(next_best != F.lit(NEG_INF), F.round(top - next_best, 6)).when(top != F.lit(NEG_INF), F.lit(float("inf")))
    return label, runner_up, F.coalesce(margin, F.lit(0.0))


def best_labels(scores: DataFrame, classes: Sequence[str], id_col: str = "article_id") -> DataFrame:
    label, top, tied = best_label_columns(classes)
    return scores.select(id_col, label.alias("label"), top.alias("score"), tied.alias("tied"))


def scores_long(scores: DataFrame, classes: Sequence[str], id_col: str = "article_id", rounded: bool = True) -> DataFrame:
    entries = F.array(*[
        F.struct(F.lit(c).alias("label"), (F.round(F.col(s), 6) if rounded else F.col(s)).alias("score"))
        for c, s in zip(classes, score_columns(classes))
    ])
    return scores.select(id_col, F.explode(entries).alias("e")).select(id_col, "e.label", "e.score")


def class_posteriors(scores: DataFrame, classes: Sequence[str], id_col: str = "article_id") -> DataFrame:
    """exp(S(d,c)) normalised over the classes, shifted by the top score so nothing underflows."""
    cols = [F.col(s) for s in score_columns(classes)]
    top = F.greatest(*cols) if len(cols) > 1 else cols[0]
    shifted = [F.exp(c - F.col("_top")) for c in cols]
    base = scores.select(id_col, *score_columns(classes), top.alias("_top"))
    with_exp = base.select(
        id_col, "_top", *[F.when(F.col(s) == F.lit(NEG_INF), F.lit(0.0)).otherwise(e).alias(f"e_{i}")
                          for i, (s, e) in enumerate(zip(score_columns(classes), shifted))]
    )
    total = sum(F.col(f"e_{i}") for i in range(len(classes)))
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("label"),
            F.when(F.col("_top") == F.lit(NEG_INF), F.lit(None).cast("double"))
            .otherwise(F.col(f"e_{i}") / total).alias("posterior"),
        )
        for i, c in enumerate(classes)
    ])
    return with_exp.select(id_col, F.explode(entries).alias("e")).select(id_col, "e.label", "e.posterior")


def explain_labels(tokens: DataFrame, model: Model, k: int, id_col: str = "article_id") -> DataFrame:
    """The k words of each document that most favoured its label over the runner-up.

    Returns id, rank (from 1), label, runner_up, word, occurrences and weight: what the word adds to
    the label's lead, rounded to 6 decimals.  Words that add nothing are left out.
    """
    columns = likelihood_columns(model.classes)
    joined = reliable(lookup_join(token_occurrences(tokens, id_col), model), "document-words")
    scores = aggregate_scores(joined, [id_col], [F.col(l) for l in columns], [F.lit(float(p)) for p in model.log_priors])
    label, runner_up, _ = runner_up_columns(model.classes)
    labels = scores.select(id_col, label.alias("label"), runner_up.alias("runner_up"))
    of_class = lambda name: F.coalesce(*[F.when(F.col(name) == c, F.col(l)) for l, c in zip(columns, model.classes)])
    weight = F.round(F.col("n") * (of_class("label") - of_class("runner_up")), 6)
    weighed = joined.where(F.col(columns[0]).isNotNull()).join(labels, id_col).withColumn("weight", weight).where("weight > 0")
    order = Window.partitionBy(id_col).orderBy(F.desc("weight"), "word")
    ranked = weighed.select(id_col, F.row_number().over(order).alias("rank"), "label", "runner_up", "word", F.col("n").alias("occurrences"), "weight")
    return ranked.where(F.col("rank") <= k)
