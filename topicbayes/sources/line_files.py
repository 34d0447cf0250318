"""Plain line files: one document, or one label line, per line.

The position of a line is its identity: line i of a label file labels line i
of the document file.  Positions must not depend on how Spark splits the
files, so each line's position is built from the block of the file it was
read from: lines are counted per (file, block start), blocks are ordered
within their file and files by path, and only that small table of block sizes
is brought together to turn counts into offsets.  The read lines are written
to the shared folder once, so every use sees the same numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicbayes.operators.labels import class_like_codes
from topicbayes.session import reliable


def number_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, file, line_no, text): 1-based positions over all files in path order.

    ``line_no`` counts within a file, ``doc_id`` across files.  Blank lines
    count.
    """
    raw = reliable(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").alias("text"),
        ),
        "lines",
    )
    blocks = raw.groupBy("file", "block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    in_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before_block", F.coalesce(F.sum("_lines").over(in_file), F.lit(0)))
    files = blocks.groupBy("file").agg(F.sum("_lines").alias("_file_lines"))
    across = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("_before_file", F.coalesce(F.sum("_file_lines").over(across), F.lit(0)))
    offsets = blocks.join(files, "file").select("file", "block", "_first", "_before_block", "_before_file")
    numbered = raw.join(offsets, ["file", "block"]).select(
        "file",
        (F.col("_before_block") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
        "text",
        "_before_file",
    )
    return numbered.select(
        (F.col("_before_file") + F.col("line_no")).cast("long").alias("doc_id"),
        "file",
        F.col("line_no").cast("long").alias("line_no"),
        "text",
    )


def read_line_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, text), one document per line."""
    return number_text_lines(spark, path).select("doc_id", "text")


def read_line_labels(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, labels): the codes of each line that contain ``CAT``, in order, untrimmed."""
    return number_text_lines(spark, path).select("doc_id", class_like_codes(F.col("text")).alias("labels"))


def read_stop_list_file(spark: SparkSession, path: str,
                        stages: dict[str, int] | None = None) -> DataFrame:
    """Stop lists stored as ``key:word|word|...`` lines, as a (list_key, stage, entries) table.

    ``stages`` maps a key to its stage; by default ``stopwords`` is stage 1
    and ``stopwords1`` stage 2, and other keys get no stage.
    """
    stages = stages or {"stopwords": 1, "stopwords1": 2}
    lines = spark.read.text(path).where(F.instr("value", ":") > 0)
    pairs = lines.select(
        F.substring_index("value", ":", 1).alias("list_key"),
        F.expr("substring(value, instr(value, ':') + 1)").alias("entries"),
    )
    stage = F.lit(None).cast("int")
    for key, value in stages.items():
        stage = F.when(F.col("list_key") == key, F.lit(value)).otherwise(stage)
    return pairs.select("list_key", stage.alias("stage"), "entries")
