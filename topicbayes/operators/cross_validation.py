"""K-fold cross-validation of the topic model in one counting pass.

Fold k holds the documents with id mod K = k.  Instead of training K models from scratch, one
aggregation keyed by word counts every (fold, class) pair and the documents of every fold.  The
model of fold k is the total minus fold k's part: its vocabulary is the words that occur in
documents outside fold k, and its counts and priors are differences of the totals.  A single join
of the held-out documents' words against the resulting table then scores every fold at once, each
document reading the columns of its own fold.

Words are counted per document while the documents are still partitioned by id.  That table is
written once; counting and scoring both read it, so a text is cleaned once and a word moves once
per document, however often it occurs there.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicbayes.operators.batches import each_batch, with_batch
from topicbayes.operators.counts import count_columns
from topicbayes.operators.model import NEG_INF, TrainedModel, log_prior, model_from_counts
from topicbayes.operators.scoring import SUM_TYPE, UNKNOWN_WORD_LOG_PROB, aggregate_scores, best_label_columns, score_columns
from topicbayes.session import reliable


@dataclass
class Folds:
    """A corpus cut into folds, and what the model of each fold learned from the others.

    ``words`` has one row per document and distinct token: id, batch, fold, classes, word and n; a document
    without tokens has one row with a NULL word.  ``counts`` has, for every word that is no stage-2
    stop word, and for every fold k, ``d_k`` = training documents with the word and ``n_k_i`` = its
    training occurrences in class i.
    """

    words: DataFrame
    counts: DataFrame
    classes: tuple[str, ...]
    priors: list[list[float]]
    n_docs: int
    class_docs: tuple[int, ...]
    id_col: str

    @property
    def k(self) -> int:
        return len(self.priors)

    def count_columns(self, fold: int) -> list[str]:
        return [f"n_{fold}_{i}" for i in range(len(self.classes))]

    def own(self, of_fold: Callable[[int], Column | float]) -> Column:
        """The value of a row's own fold; ``of_fold`` gives the column or number of each fold."""
        values = [of_fold(k) for k in range(self.k)]
        return F.element_at(F.array(*[v if isinstance(v, Column) else F.lit(v) for v in values]), F.col("fold") + 1)

    def own_priors(self) -> list[Column]:
        return [self.own(lambda k, i=i: self.priors[k][i]) for i in range(len(self.classes))]

    def labelled_words(self) -> DataFrame:
        """The words of the documents that carry a class, which are the ones to score."""
        return self.words.where(F.size("classes") > 0)


def cut_into_folds(tokens: DataFrame, doc_classes: DataFrame, classes: Sequence[str], stage2: Sequence[str],
                   folds: int, id_col: str) -> Folds:
    members = F.coalesce(F.col("classes"), F.array().cast("array<string>"))
    docs = with_batch(tokens).join(doc_classes.select(id_col, "classes"), id_col, "left").select(
        id_col, "batch", F.pmod(F.col(id_col), F.lit(folds)).cast("int").alias("fold"), members.alias("classes"), F.explode_outer("tokens").alias("word")
    )
    words = reliable(docs.groupBy(id_col, "batch", "fold", "classes", "word").agg(F.count("word").alias("n")), "fold-words", ["batch"])

    per_fold = words.select(id_col, "fold", "classes").distinct().groupBy("fold").agg(
        F.count("*").alias("n"), *[F.count_if(F.array_contains("classes", c)).alias(f"c_{i}") for i, c in enumerate(classes)]
    ).collect()
    total = lambda column, left_out=None: sum(row[column] for row in per_fold if row["fold"] != left_out)
    class_docs = [f"c_{i}" for i in range(len(classes))]
    priors = [[log_prior(total(c, k), total("n", k)) for c in class_docs] for k in range(folds)]

    vocabulary = words.where(F.col("word").isNotNull() & ~F.col("word").isin(list(stage2)))
    outside = {k: F.col("fold") != k for k in range(folds)}
    sums = [F.count_if(outside[k]).alias(f"d_{k}") for k in range(folds)]
    sums += [F.sum(F.when(outside[k] & F.array_contains("classes", c), F.col("n")).otherwise(0)).alias(f"n_{k}_{i}")
             for k in range(folds) for i, c in enumerate(classes)]
    counts = reliable(vocabulary.groupBy("word").agg(*sums), "fold-counts")
    return Folds(words, counts, tuple(classes), priors, total("n"), tuple(total(c) for c in class_docs), id_col)


def train_on_all_folds(folds: Folds, smoothing: float = 1.0, min_documents: int = 1) -> TrainedModel:
    """The model of all documents.  Every document is outside all folds but its own, so it was counted one time less than there are folds."""
    whole = lambda columns: F.expr(f"({' + '.join(columns)}) div {folds.k - 1}")
    kept = folds.counts.where(whole([f"d_{k}" for k in range(folds.k)]) >= min_documents)
    counts = kept.select("word", *[whole([f"n_{k}_{i}" for k in range(folds.k)]).alias(n) for i, n in enumerate(count_columns(folds.classes))])
    return model_from_counts(counts, folds.classes, folds.n_docs, folds.class_docs, smoothing)


def held_out_scores(folds: Folds) -> DataFrame:
    """Wide scores of every labelled document under the model of its fold: id, fold, classes and ``s_i``."""
    every, columns = range(folds.k), range(len(folds.classes))
    stats = folds.counts.agg(
        *[F.count_if(F.col(f"d_{k}") > 0).alias(f"v_{k}") for k in every],
        *[F.sum(c).alias(c) for k in every for c in folds.count_columns(k)],
    ).first()
    size = lambda k, i: float((stats[f"n_{k}_{i}"] or 0) + stats[f"v_{k}"])
    table = folds.counts.select(
        "word", *[F.when(F.col(f"d_{k}") > 0, F.ln((F.col(f"n_{k}_{i}") + 1).cast("double") / F.lit(size(k, i)))).alias(f"l_{k}_{i}")
                  for k in every for i in columns],
    )
    likelihoods = [folds.own(lambda k, i=i: F.col(f"l_{k}_{i}")) for i in columns]
    keys = [folds.id_col, "fold", "classes"]
    return each_batch(folds.labelled_words(), lambda words: aggregate_scores(words.join(table, "word", "left"), keys, likelihoods, folds.own_priors()))


def _accuracy() -> Column:
    return F.when(F.col("scored") > 0, F.col("correct") / F.col("scored")).alias("accuracy")


def cross_validate(tokens: DataFrame, doc_classes: DataFrame, classes: Sequence[str], stage2: Sequence[str],
                   folds: int = 5, id_col: str = "article_id") -> DataFrame:
    """Per fold: documents scored (those with a class), correct predictions, accuracy."""
    scores = held_out_scores(cut_into_folds(tokens, doc_classes, classes, stage2, folds, id_col))
    label, _, _ = best_label_columns(classes)
    judged = scores.groupBy("fold").agg(F.count("*").alias("scored"), F.count_if(F.array_contains("classes", label)).alias("correct"))
    every_fold = tokens.sparkSession.range(folds).select(F.col("id").cast("int").alias("fold"))
    counted = every_fold.join(judged, "fold", "left").select("fold", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("scored", "correct")])
    return counted.select("fold", "scored", "correct", _accuracy()).orderBy("fold")


def suspect_labels(folds: Folds) -> DataFrame:
    """The documents whose predicted label is not among their classes, under a model trained without them.

    Returns id, classes (in class order), predicted and margin: how far the predicted class is
    ahead of the best of the document's own, infinite if none of these can occur.
    """
    classes, scores = folds.classes, held_out_scores(folds)
    label, _, _ = best_label_columns(classes)
    own = [F.when(F.array_contains("classes", c), F.col(s)) for c, s in zip(classes, score_columns(classes))]
    top = F.coalesce(*[F.when(F.col("predicted") == c, F.col(s)) for c, s in zip(classes, score_columns(classes))])
    best_own = F.greatest(*own, F.lit(NEG_INF))
    margin = F.when(best_own == F.lit(NEG_INF), F.lit(float("inf"))).otherwise(F.round(top - best_own, 6))
    in_order = F.filter(F.lit(list(classes)), lambda c: F.array_contains(F.col("classes"), c))
    rejected = scores.withColumn("predicted", label).where(~F.array_contains("classes", F.col("predicted")))
    return rejected.select(folds.id_col, in_order.alias("classes"), "predicted", margin.alias("margin"))


def grid_accuracy(parts: Folds, smoothings: Sequence[float], least_documents: Sequence[int]) -> DataFrame:
    """Cross-validated accuracy for every pair of smoothing and least number of documents a word must occur in.

    Returns smoothing, min_documents, scored, correct and accuracy, summed over the folds.

    A word is in the vocabulary of a limit if that many training documents hold it, so words fall
    into bands between the limits.  A document's words are summed once per band and smoothing.
    These sums leave out the likelihoods' denominators, which are the same for all words and come
    in at the end, from a table with one row per fold and pair.
    """
    id_col, classes = parts.id_col, parts.classes
    limits, columns = sorted(set(least_documents)), range(len(classes))
    reached = F.coalesce(parts.own(lambda k: F.col(f"d_{k}")), F.lit(0))
    own = [id_col, "fold", "classes", "n", sum(F.when(reached >= m, 1).otherwise(0) for m in limits).alias("band"),
           *[parts.own(lambda k, i=i: F.col(f"n_{k}_{i}")).alias(f"n_{i}") for i in columns]]
    term = lambda a, i: F.sum((F.col("n") * F.ln(F.col(f"n_{i}") + F.lit(float(a)))).cast(SUM_TYPE))
    # A limit's vocabulary holds the words of all bands above it.
    known = lambda c: F.coalesce(F.sum(F.when(F.col("band") > F.col("limit"), F.col(c))), F.lit(0))

    def sum_up(words: DataFrame) -> DataFrame:
        bands = words.join(parts.counts, "word", "left").select(*own).groupBy(id_col, "fold", "classes", "band").agg(
            F.sum("n").alias("tokens"), *[term(a, i).alias(f"k_{j}_{i}") for j, a in enumerate(smoothings) for i in columns]
        )
        return bands.withColumn("limit", F.explode(F.lit(list(range(len(limits)))))).groupBy(id_col, "fold", "classes", "limit").agg(
            F.sum("tokens").alias("tokens"), known("tokens").alias("known"),
            *[known(f"k_{j}_{i}").cast("double").alias(f"k_{j}_{i}") for j in range(len(smoothings)) for i in columns],
        )

    per_limit = each_batch(parts.labelled_words(), sum_up)
    pairs = F.array(*[F.struct(F.lit(float(a)).alias("smoothing"), *[F.col(f"k_{j}_{i}").alias(f"k_{i}") for i in columns]) for j, a in enumerate(smoothings)])
    sums = per_limit.select("fold", "classes", "limit", "tokens", "known", F.inline(pairs))
    found = sums.join(F.broadcast(_denominators(parts, smoothings, limits)), ["fold", "limit", "smoothing"])
    penalty = (F.col("tokens") - F.col("known")) * F.lit(UNKNOWN_WORD_LOG_PROB)
    scores = found.select("smoothing", "min_documents", "classes", *[
        (F.col(f"k_{i}") - F.col("known") * F.col(f"q_{i}") + penalty + prior).alias(s)
        for i, (prior, s) in enumerate(zip(parts.own_priors(), score_columns(classes)))
    ])
    label, _, _ = best_label_columns(classes)
    judged = scores.groupBy("smoothing", "min_documents").agg(F.count("*").alias("scored"), F.count_if(F.array_contains("classes", label)).alias("correct"))
    spark = parts.words.sparkSession
    grid = spark.createDataFrame([(float(a), m) for a in smoothings for m in limits], "smoothing double, min_documents int")
    counted = grid.join(F.broadcast(judged), ["smoothing", "min_documents"], "left")
    return counted.select("smoothing", "min_documents", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("scored", "correct")]).select("*", _accuracy())


def _denominators(parts: Folds, smoothings: Sequence[float], limits: Sequence[int]) -> DataFrame:
    """Per fold, limit and smoothing a: ``q_i`` = ln(T(i) + a |V|) of class i, 0 for an empty vocabulary."""
    every, columns = range(parts.k), range(len(parts.classes))
    within = {(k, r): F.col(f"d_{k}") >= m for k in every for r, m in enumerate(limits)}
    stats = parts.counts.agg(
        *[F.count_if(condition).alias(f"v_{k}_{r}") for (k, r), condition in within.items()],
        *[F.sum(F.when(condition, F.col(f"n_{k}_{i}"))).alias(f"t_{k}_{r}_{i}") for (k, r), condition in within.items() for i in columns],
    ).first()
    rows = []
    for k, r in within:
        for a in smoothings:
            sizes = [(stats[f"t_{k}_{r}_{i}"] or 0) + a * stats[f"v_{k}_{r}"] for i in columns]
            rows.append((k, r, limits[r], float(a), *[math.log(size) if size > 0 else 0.0 for size in sizes]))
    schema = "fold int, limit int, min_documents int, smoothing double, " + ", ".join(f"q_{i} double" for i in columns)
    return parts.counts.sparkSession.createDataFrame(rows, schema)
