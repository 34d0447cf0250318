"""Label lines: corrections, parsing, pairing with documents and validation.

A label line belongs to the document at the same file position
``(batch_id, line_no)``.  A position may receive corrections: the delivery
with the latest ``delivered_at`` is the current one.  Copies of one delivery
are identical.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITION = ["batch_id", "line_no"]
# The ASCII whitespace a code is trimmed of: space, tab, LF, VT, FF and CR.
CODE_WHITESPACE = " \t\n\x0b\x0c\r"


def trim_code(col: Column) -> Column:
    return F.btrim(col, F.lit(CODE_WHITESPACE))


def read_labels(topic_lines: DataFrame) -> DataFrame:
    """One row per distinct delivery with its codes split on commas, untouched."""
    distinct = topic_lines.dropDuplicates(["batch_id", "line_no", "delivered_at"])
    return distinct.select(
        "batch_id", "line_no", "delivered_at", F.split(F.col("codes"), ",", -1).alias("codes")
    )


def current_label_lines(topic_lines: DataFrame) -> DataFrame:
    """One row per position: the latest delivery and how many distinct deliveries it had.

    Replaying a delivery or changing the arrival order gives the same result,
    since the outcome depends only on the set of distinct deliveries.
    """
    return topic_lines.groupBy(*POSITION).agg(
        F.max_by("codes", "delivered_at").alias("codes"),
        F.max("delivered_at").alias("delivered_at"),
        F.count_distinct("delivered_at").alias("versions"),
    )


def class_like_codes(codes: Column) -> Column:
    """Pieces of a comma-separated line that contain ``CAT``, untrimmed, in order."""
    pieces = F.split(F.coalesce(codes, F.lit("")), ",", -1)
    return F.filter(pieces, lambda piece: piece.contains("CAT"))


def parse_labels(current: DataFrame) -> DataFrame:
    return current.select(*POSITION, class_like_codes(F.col("codes")).alias("labels"))


def attach_labels(positions: DataFrame, current: DataFrame) -> DataFrame:
    """Documents paired with the current label line at their position (inner join)."""
    return positions.join(current.select(*POSITION, "codes"), POSITION, "inner").select(
        "article_id", "batch_id", "line_no", "codes"
    )


def label_slots(labelled: DataFrame, slots: int = 4) -> DataFrame:
    labels = class_like_codes(F.col("codes"))
    return labelled.select(
        "article_id",
        *[trim_code(F.get(labels, i)).alias(f"label_{i + 1}") for i in range(slots)],
    )


def explode_labels(labelled: DataFrame) -> DataFrame:
    """One row per document and distinct trimmed class-like code."""
    labels = F.array_distinct(F.transform(class_like_codes(F.col("codes")), trim_code))
    return labelled.select("article_id", F.explode(labels).alias("label"))


def document_classes(labelled: DataFrame, classes: Sequence[str], id_col: str = "article_id") -> DataFrame:
    """Per labelled document, the distinct codes that are exactly one of ``classes``.

    Documents without such a code keep an empty array: they count as
    documents but carry no class.
    """
    pieces = F.transform(F.split(F.coalesce(F.col("codes"), F.lit("")), ",", -1), trim_code)
    kept = F.array_distinct(F.filter(pieces, lambda code: code.isin(list(classes))))
    return labelled.select(id_col, kept.alias("classes"))


def label_line_audit(current: DataFrame, positions: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Code counts and flags per current label line, and whether a document sits there."""
    pieces = F.filter(
        F.transform(F.split(F.coalesce(F.col("codes"), F.lit("")), ",", -1), trim_code),
        lambda piece: piece != "",
    )
    occupied = positions.select(*POSITION).distinct().withColumn("has_article", F.lit(True))
    audited = current.select(*POSITION, pieces.alias("pieces")).select(
        *POSITION,
        F.size("pieces").alias("codes_total"),
        F.size(F.array_distinct(F.filter("pieces", lambda p: p.isin(list(classes))))).alias("classes"),
        F.size(F.filter("pieces", lambda p: p.contains("CAT") & ~p.isin(list(classes)))).alias("unknown_cat"),
        (F.size(F.array_distinct("pieces")) < F.size("pieces")).alias("repeated"),
    )
    return audited.join(occupied, POSITION, "left").select(
        *POSITION,
        "codes_total",
        "classes",
        "unknown_cat",
        "repeated",
        F.coalesce(F.col("has_article"), F.lit(False)).alias("has_article"),
    )


def unpaired_positions(positions: DataFrame, topic_lines: DataFrame) -> DataFrame:
    """Positions present on one side only, found with one union and one aggregation."""
    sides = positions.select(*POSITION, F.lit(1).alias("_article"), F.lit(0).alias("_label")).unionByName(
        topic_lines.select(*POSITION, F.lit(0).alias("_article"), F.lit(1).alias("_label"))
    )
    seen = sides.groupBy(*POSITION).agg(F.max("_article").alias("a"), F.max("_label").alias("l"))
    return seen.where(F.col("a") != F.col("l")).select(
        *POSITION, F.when(F.col("a") == 1, "article_only").otherwise("label_only").alias("side")
    )
