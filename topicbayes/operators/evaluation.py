"""Evaluation of predictions against editors' labels, and cross-validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicbayes.operators.labels import trim_code


def actual_labels(reviews: DataFrame, classes: Sequence[str]) -> DataFrame:
    """The latest review per article, trimmed and upper-cased, kept when it names a class."""
    latest = reviews.groupBy("article_id").agg(F.max_by("topic", "reviewed_at").alias("topic"))
    return latest.select("article_id", F.upper(trim_code(F.col("topic"))).alias("actual")).where(
        F.col("actual").isin(list(classes))
    )


def class_pairs(spark, classes: Sequence[str]) -> DataFrame:
    """Every (actual, predicted) pair of classes, with the class ranks for ordering."""
    rows = [(a, b, i + 1, j + 1) for i, a in enumerate(classes) for j, b in enumerate(classes)]
    return spark.createDataFrame(rows, "actual string, predicted string, actual_rank int, predicted_rank int")


def confusion_matrix(predictions: DataFrame, actual: DataFrame, classes: Sequence[str]) -> DataFrame:
    """(actual, predicted, articles) for every pair of classes, zeros included."""
    spark = predictions.sparkSession
    counts = actual.join(predictions.select("article_id", F.col("label").alias("predicted")), "article_id").groupBy(
        "actual", "predicted"
    ).agg(F.count_distinct("article_id").alias("articles"))
    return class_pairs(spark, classes).join(F.broadcast(counts), ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("articles"), F.lit(0)).cast("long").alias("articles"),
        "actual_rank", "predicted_rank",
    ).orderBy("actual_rank", "predicted_rank").drop("actual_rank", "predicted_rank")


def confusion_by_group(predictions: DataFrame, actual: DataFrame, groups: DataFrame, group_col: str, classes: Sequence[str]) -> DataFrame:
    """A confusion matrix for every group with evaluated articles: group, actual, predicted, articles and share.

    ``share`` is the pair's part of the group's articles with that actual label, NULL if there are
    none.  Articles whose group is NULL make one group.
    """
    joined = actual.join(predictions.select("article_id", "label"), "article_id").join(groups, "article_id")
    count = lambda a, p: F.count_if((F.col("actual") == a) & (F.col("label") == p))
    pair = lambda a, p: F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), count(a, p).alias("articles"), F.count_if(F.col("actual") == a).alias("of"))
    cells = joined.groupBy(group_col).agg(F.array(*[pair(a, p) for a in classes for p in classes]).alias("cells")).select(group_col, F.inline("cells"))
    return cells.select(group_col, "actual", "predicted", "articles", F.when(F.col("of") > 0, F.col("articles") / F.col("of")).alias("share"))


def precision_recall(confusion: DataFrame, classes: Sequence[str]) -> DataFrame:
    spark = confusion.sparkSession
    support = confusion.groupBy(F.col("actual").alias("label")).agg(F.sum("articles").alias("support"))
    predicted = confusion.groupBy(F.col("predicted").alias("label")).agg(F.sum("articles").alias("predicted"))
    hits = confusion.where(F.col("actual") == F.col("predicted")).select(
        F.col("actual").alias("label"), F.col("articles").alias("true_positives")
    )
    ranks = spark.createDataFrame([(c, i + 1) for i, c in enumerate(classes)], "label string, rank int")
    table = ranks.join(support, "label", "left").join(predicted, "label", "left").join(hits, "label", "left")
    table = table.select(
        "label", "rank",
        F.coalesce("support", F.lit(0)).cast("long").alias("support"),
        F.coalesce("predicted", F.lit(0)).cast("long").alias("predicted"),
        F.coalesce("true_positives", F.lit(0)).cast("long").alias("true_positives"),
    )
    precision = F.when(F.col("predicted") > 0, F.col("true_positives") / F.col("predicted"))
    recall = F.when(F.col("support") > 0, F.col("true_positives") / F.col("support"))
    table = table.select("*", precision.alias("precision"), recall.alias("recall"))
    f1 = F.when(
        F.col("precision").isNotNull() & F.col("recall").isNotNull() & ((F.col("precision") + F.col("recall")) > 0),
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    )
    return table.select("label", "support", "predicted", "true_positives", "precision", "recall",
                        f1.alias("f1"), "rank").orderBy("rank").drop("rank")


def accuracy_by_group(predictions: DataFrame, actual: DataFrame, groups: DataFrame, group_col: str) -> DataFrame:
    """Per group: reviewed articles, correct predictions and their share."""
    joined = actual.join(predictions.select("article_id", "label"), "article_id").join(groups, "article_id")
    return joined.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("reviewed"),
        F.sum(F.when(F.col("label") == F.col("actual"), 1).otherwise(0)).cast("long").alias("correct"),
    ).select(group_col, "reviewed", "correct", (F.col("correct") / F.col("reviewed")).alias("accuracy"))


def compare_predictions(actual: DataFrame, saved: DataFrame, new: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Per actual class: articles, and for how many of them both models, one or neither gave that label."""
    labels = actual.join(saved.select("article_id", F.col("label").alias("saved")), "article_id").join(
        new.select("article_id", F.col("label").alias("new")), "article_id"
    )
    saved_right, new_right = F.col("saved") == F.col("actual"), F.col("new") == F.col("actual")
    cases = {
        "articles": F.lit(True), "both_right": saved_right & new_right, "only_saved_right": saved_right & ~new_right,
        "only_new_right": ~saved_right & new_right, "neither_right": ~saved_right & ~new_right,
    }
    counted = labels.groupBy("actual").agg(*[F.count_if(condition).alias(name) for name, condition in cases.items()])
    every_class = actual.sparkSession.createDataFrame([(c,) for c in classes], "actual string")
    return every_class.join(counted, "actual", "left").select("actual", *[F.coalesce(name, F.lit(0)).alias(name) for name in cases])
