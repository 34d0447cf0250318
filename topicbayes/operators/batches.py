"""Documents in batches, so that a larger corpus is joined to its words' counts in more tasks, not in larger ones.

A join by word brings the words of all documents into as many tasks as the session has shuffle
partitions, and each task holds sums for nearly every document.  Documents are scored independently
of each other, so each batch gets a join of its own.  The table of counts is the same in all of
them, and Spark shuffles it once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How many partitions of tokenized texts make up a batch, for each shuffle partition of the session.
TEXTS_PER_TASK = 3


def with_batch(tokens: DataFrame) -> DataFrame:
    """Adds ``batch``, counted from 0, to a table with one row per document.  Neighbouring partitions share a batch."""
    size = TEXTS_PER_TASK * int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tokens.withColumn("batch", F.floor(F.spark_partition_id() / size).cast("int"))


def each_batch(words: DataFrame, score: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``score`` makes of every batch of documents, put together."""
    last = words.agg(F.max("batch")).first()[0] or 0
    return reduce(DataFrame.unionByName, [score(words.where(F.col("batch") == b)) for b in range(last + 1)])
