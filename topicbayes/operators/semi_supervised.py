"""Training from labelled and unlabelled documents together.

Every document has a membership from 0 to 1 in each class.  Labelled documents keep theirs.
Unlabelled ones start with none and then take the class probabilities that the current model gives
them, again and again (expectation maximisation).  The counts of the labelled documents never
change, so only unlabelled ones are scored and counted anew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicbayes.operators.counts import count_columns
from topicbayes.operators.model import NEG_INF, Model, likelihood_columns
from topicbayes.operators.scoring import aggregate_scores, lookup_join, score_columns
from topicbayes.session import reliable


def membership_columns(classes: Sequence[str]) -> list[Column]:
    """``m_i``, the posterior of each class from the wide ``s_i`` columns; 0 if no class can occur."""
    scores = [F.col(s) for s in score_columns(classes)]
    top = F.greatest(*scores)
    # Shifted by the top score, no sum underflows.
    shares = [F.when(s == F.lit(NEG_INF), 0.0).otherwise(F.exp(s - top)) for s in scores]
    return [F.when(top == F.lit(NEG_INF), 0.0).otherwise(share / sum(shares)).alias(f"m_{i}") for i, share in enumerate(shares)]


def _model(counts: DataFrame, classes: Sequence[str], n_docs: int, class_docs: Sequence[float]) -> Model:
    """The model of fractional word counts ``n_i``; ``counts`` is read twice."""
    columns = count_columns(classes)
    stats = counts.agg(F.count("*").alias("v"), *[F.sum(n).alias(n) for n in columns]).first()
    sizes = [float((stats[n] or 0) + stats["v"]) for n in columns]
    likelihoods = [F.ln((F.col(n) + 1) / F.lit(size)).alias(l) for n, size, l in zip(columns, sizes, likelihood_columns(classes))]
    priors = tuple(math.log(d / n_docs) if d > 0 else NEG_INF for d in class_docs)
    return Model(tuple(classes), counts.select("word", *likelihoods), priors)


def train_with_unlabelled(tokens: DataFrame, doc_classes: DataFrame, classes: Sequence[str], stage2: Sequence[str],
                          rounds: int = 10, id_col: str = "article_id", more_tokens: Sequence[DataFrame] = ()) -> Model:
    """Trains on all documents in ``tokens``; those without a class in ``doc_classes`` are the unlabelled ones.

    The vocabulary and the number of documents cover both kinds from the start.  ``more_tokens`` are
    further tables like ``tokens``.  Each table's words are counted where its documents lie, which a
    union of the tables would not allow.
    """
    columns, members = count_columns(classes), [f"m_{i}" for i in range(len(classes))]
    carried = F.coalesce(F.col("classes"), F.array().cast("array<string>"))

    def count_words(part: DataFrame) -> DataFrame:
        docs = part.select(id_col, "tokens").join(doc_classes.select(id_col, "classes"), id_col, "left").select(
            id_col, (F.size(carried) > 0).alias("labelled"), *[F.array_contains(carried, c).cast("double").alias(m) for c, m in zip(classes, members)],
            F.explode_outer("tokens").alias("word"),
        )
        return docs.groupBy(id_col, "labelled", *members, "word").agg(F.count("word").alias("n"))

    words = reliable(reduce(DataFrame.unionByName, map(count_words, [tokens, *more_tokens])), "document-words")
    documents = words.select(id_col, "labelled", *members).distinct()
    fixed = documents.agg(F.count("*").alias("n"), *[F.sum(m).alias(m) for m in members]).first()
    if not fixed["n"]:
        raise ValueError("cannot train a model: there are no training documents")

    counted = lambda rows: rows.where(F.col("word").isNotNull() & ~F.col("word").isin(list(stage2))).groupBy("word").agg(
        *[F.sum(F.col("n") * F.col(m)).alias(n) for m, n in zip(members, columns)]
    )
    labelled = reliable(counted(words), "labelled-counts")
    unlabelled = reliable(words.where("NOT labelled").select(id_col, "word", "n"), "unlabelled-words")
    model = _model(labelled, classes, fixed["n"], [fixed[m] for m in members])
    for _ in range(rounds):
        likelihoods, priors = [F.col(l) for l in likelihood_columns(classes)], [F.lit(p) for p in model.log_priors]
        scores = aggregate_scores(lookup_join(unlabelled, model), [id_col], likelihoods, priors, "double")
        posteriors = reliable(scores.select(id_col, *membership_columns(classes)), "memberships")
        class_docs = posteriors.agg(*[F.sum(m).alias(m) for m in members]).first()
        added = counted(unlabelled.join(posteriors, id_col))
        both = labelled.unionByName(added).groupBy("word").agg(*[F.sum(n).alias(n) for n in columns])
        model = _model(reliable(both, "counts"), classes, fixed["n"], [fixed[m] + (class_docs[m] or 0.0) for m in members])
    return model
