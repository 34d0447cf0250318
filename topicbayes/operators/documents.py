"""Documents: deduplicated corpora, cleaned text, tokens and positions.

A stored row may be delivered more than once; copies share their key and are
identical, so every operator keeps one row per key.  Where no text is read,
deduplication runs as an aggregation, so a key with very many copies is reduced
on the map side before the shuffle.  Texts are dealt out by id to as many tasks
as their size asks for, and copies meet there.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicbayes.functions.text import as_text, clean_text, drop_stopword_tokens, tokenize
from topicbayes.session import reliable

#: About how many bytes of text a task gets to clean and count.
TASK_BYTES = 8 << 20


def spread_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The same rows, all of an id together, in so many partitions that each has about ``TASK_BYTES`` of text.

    Counting a document's words takes many times the memory of its text.  So a larger corpus needs
    more tasks, not larger ones, whatever number of shuffle partitions the session has.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.repartition(max(least, math.ceil(size / TASK_BYTES)), id_col)


def read_documents(articles: DataFrame) -> DataFrame:
    """One row per article: its position, feed and raw text (NULL becomes empty)."""
    return (
        articles.select("article_id", "batch_id", "line_no", "feed_id", as_text("body").alias("text"))
        .dropDuplicates(["article_id"])
    )


def document_positions(articles: DataFrame) -> DataFrame:
    """One row per article with its file position and feed; the text is not read."""
    return articles.select("article_id", "batch_id", "line_no", "feed_id").dropDuplicates(["article_id"])


def cleaned_documents(docs: DataFrame, stage1: Sequence[str], id_col: str = "article_id", text_col: str = "body") -> DataFrame:
    """One row per id with its cleaned text.

    Copies are dropped first, so each text is cleaned once, and the shuffle
    spreads the cleaning over all cores however the input was split.
    """
    distinct = spread_texts(docs.select(id_col, text_col), id_col, text_col).dropDuplicates([id_col])
    return distinct.select(id_col, clean_text(text_col, stage1).alias("text"))


def document_tokens(docs: DataFrame, stage1: Sequence[str], id_col: str = "article_id", text_col: str = "body") -> DataFrame:
    """One row per id with its ordered tokens (possibly empty)."""
    cleaned = cleaned_documents(docs, stage1, id_col, text_col)
    return cleaned.select(id_col, tokenize(F.col("text")).alias("tokens"))


def vocabulary_tokens(tokens: DataFrame, stage2: Sequence[str], id_col: str = "article_id") -> DataFrame:
    """Each document's tokens without the stage-2 stop words."""
    return tokens.select(id_col, drop_stopword_tokens(F.col("tokens"), stage2).alias("tokens"))


def number_documents(positions: DataFrame, order: Sequence[str], id_col: str = "article_id") -> DataFrame:
    """Dense 1-based ``doc_no`` in the given total order, independent of partitioning.

    The rows are range-partitioned and sorted once, and each gets a
    partition-local id.  Only the table of partition sizes (one row per
    partition) is brought together to turn sizes into offsets, and it is small
    enough to broadcast.  The sorted ids are written to the checkpoint folder,
    so both uses of them read the same numbering.
    """
    sorted_ids = positions.select(id_col, *[c for c in order if c != id_col]).orderBy(*order)
    local = reliable(
        sorted_ids.select(
            id_col,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    with_pos = local.select(
        id_col, "_part", (F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)).alias("_pos")
    )
    sizes = with_pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(_running_partitions()) - F.col("_size")).alias("_offset"),
    )
    return with_pos.join(F.broadcast(offsets), "_part").select(
        id_col, (F.col("_offset") + F.col("_pos") + 1).alias("doc_no")
    )


def _running_partitions():
    from pyspark.sql import Window

    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def latest_revision_tokens(incoming: DataFrame, stage1: Sequence[str]) -> DataFrame:
    """(article_id, revision, tokens) of each incoming article's highest revision.

    As in ``cleaned_documents``, the text is cleaned after the shuffle that
    picks the revision.
    """
    latest = spread_texts(incoming.select("article_id", "revision", "body"), "article_id", "body").groupBy("article_id").agg(
        F.max_by(F.struct("revision", as_text("body").alias("body")), "revision").alias("r")
    )
    return latest.select("article_id", "r.revision", tokenize(clean_text("r.body", stage1)).alias("tokens"))
