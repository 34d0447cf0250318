"""Model and prediction files in the classifier's line text format.

* likelihood file: one line per word, ``word,L1,L2,...`` in class order;
* prior file: one line of log-priors in class order;
* prediction file: ``DocClassifer [docId=<id>, label=<label>]`` per document.

Files have no header and no quoting.  Numbers are written so they parse back
to the same double, ``-Infinity`` included.  Every writer fails when its
output folder already exists.  Readers validate each line and set aside the
lines they reject, with the reason, instead of failing on them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicbayes.session import reliable
from topicbayes.functions.text import java_trim
from topicbayes.operators.model import Model, likelihood_columns

# A stored number: optional sign, digits with an optional fraction or a bare
# fraction, an optional exponent, surrounding ASCII whitespace; or -Infinity.
NUMBER_PATTERN = (
    r"^[ \t\n\x0B\f\r]*(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|-Infinity)[ \t\n\x0B\f\r]*$"
)
_NUMBER_RE = re.compile(NUMBER_PATTERN.replace(r"\x0B", "\x0b"))
PREDICTION_FORMAT = "DocClassifer [docId=%d, label=%s]"


def number_text(col) -> F.Column:
    """A double as text that parses back to the same value (``-Infinity`` for -inf)."""
    return col.cast("string")


def likelihood_lines(model: Model) -> DataFrame:
    """(word, line) for every word of the model."""
    ls = likelihood_columns(model.classes)
    return model.table.select(
        "word", F.concat_ws(",", F.col("word"), *[number_text(F.col(l)) for l in ls]).alias("line")
    )


def write_likelihoods(model: Model, path: str) -> DataFrame:
    """Write the likelihood lines as a text folder and return them as (word, line)."""
    likelihood_lines(model).select("line").write.mode("errorifexists").text(path)
    spark = model.table.sparkSession
    return spark.read.text(path).select(
        F.substring_index(F.col("value"), ",", 1).alias("word"), F.col("value").alias("line")
    )


def prior_line(spark: SparkSession, log_priors: Sequence[float]) -> DataFrame:
    row = spark.createDataFrame([tuple(float(p) for p in log_priors)],
                                ", ".join(f"p{i} double" for i in range(len(log_priors))))
    return row.select(F.concat_ws(",", *[number_text(F.col(f"p{i}")) for i in range(len(log_priors))]).alias("line"))


def write_priors(spark: SparkSession, log_priors: Sequence[float], path: str) -> DataFrame:
    """Write the one prior line as a text folder and return it."""
    prior_line(spark, log_priors).coalesce(1).write.mode("errorifexists").text(path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def write_predictions(predictions: DataFrame, path: str, id_col: str = "article_id") -> DataFrame:
    """Write one prediction line per document, ordered by id, and return the written lines in that order."""
    lines = predictions.select(
        F.col(id_col), F.format_string(PREDICTION_FORMAT, F.col(id_col), F.col("label")).alias("line")
    ).orderBy(id_col)
    lines.select("line").write.mode("errorifexists").text(path)
    written = predictions.sparkSession.read.text(path).select(F.col("value").alias("line"))
    return written.orderBy(F.regexp_extract("line", r"docId=(-?\d+)", 1).cast("long"))


def _is_number(col) -> F.Column:
    return col.rlike(NUMBER_PATTERN)


def _parse_number(col) -> F.Column:
    return java_trim(col).try_cast("double")


def validate_likelihood_lines(lines: DataFrame, n_classes: int = 4) -> DataFrame:
    """Every stored line with ``reason`` NULL when valid, else why it is rejected.

    A valid line splits on commas into the word and one number per class.  Of
    several valid lines for one word the first by (shard, line_no) counts;
    the later ones are rejected as ``repeated_word``.
    """
    fields = F.split(F.col("line"), ",", -1)
    checked = lines.select(
        "shard", "line_no", "line", fields.alias("fields")
    ).select(
        "shard", "line_no", "line", "fields",
        F.when(F.size("fields") != n_classes + 1, F.lit("field_count"))
        .when(~F.forall(F.slice("fields", 2, n_classes), _is_number), F.lit("bad_number"))
        .alias("reason"),
    )
    valid = checked.where(F.col("reason").isNull()).select(
        "shard", "line_no", F.get(F.col("fields"), 0).alias("word")
    )
    first = valid.groupBy("word").agg(F.min(F.struct("shard", "line_no")).alias("first"))
    repeated = valid.join(first, "word").where(F.struct("shard", "line_no") != F.col("first")).select(
        "shard", "line_no", F.lit("repeated_word").alias("repeat")
    )
    return checked.join(repeated, ["shard", "line_no"], "left").select(
        "shard", "line_no", "line", "fields", F.coalesce(F.col("reason"), F.col("repeat")).alias("reason")
    )


def quarantine_likelihood_lines(lines: DataFrame, n_classes: int = 4) -> DataFrame:
    """The rejected lines: shard, line_no, line, reason."""
    return validate_likelihood_lines(lines, n_classes).where(F.col("reason").isNotNull()).select(
        "shard", "line_no", "line", "reason"
    )


def read_likelihoods(lines: DataFrame, classes: Sequence[str]) -> DataFrame:
    """The accepted lines as a wide table: word and one ``l_i`` column per class."""
    checked = validate_likelihood_lines(lines, len(classes)).where(F.col("reason").isNull())
    return checked.select(
        F.get(F.col("fields"), 0).alias("word"),
        *[_parse_number(F.get(F.col("fields"), i + 1)).alias(l) for i, l in enumerate(likelihood_columns(classes))],
    )


def likelihoods_long(wide: DataFrame, classes: Sequence[str]) -> DataFrame:
    entries = F.array(*[
        F.struct(F.lit(c).alias("label"), F.col(l).alias("log_likelihood"))
        for c, l in zip(classes, likelihood_columns(classes))
    ])
    return wide.select("word", F.explode(entries).alias("e")).select("word", "e.label", "e.log_likelihood")


def parse_number(text: str) -> float:
    if not _NUMBER_RE.match(text):
        raise ValueError(f"not a stored number: {text!r}")
    return float(text.strip(" \t\n\x0b\f\r"))


def read_priors(lines: DataFrame, classes: Sequence[str]) -> tuple[float, ...]:
    """The log-priors of the first line by (shard, line_no); the others are stale."""
    row = lines.agg(F.min_by("line", F.struct("shard", "line_no")).alias("line")).collect()[0]
    if row["line"] is None:
        raise ValueError("the prior file holds no line")
    values = row["line"].split(",")
    if len(values) != len(classes):
        raise ValueError(f"the prior line holds {len(values)} values, expected {len(classes)}")
    return tuple(parse_number(v) for v in values)


def load_model(likelihood_lines_df: DataFrame, prior_lines_df: DataFrame, classes: Sequence[str],
               quarantine_path: str | None = None) -> Model:
    """A scoring model from stored likelihood and prior lines.

    The lines are validated once into a table in the shared folder.  The
    rejected ones are written to ``quarantine_path`` when given.
    """
    validated = reliable(validate_likelihood_lines(likelihood_lines_df, len(classes)), "validated-lines")
    if quarantine_path is not None:
        validated.where(F.col("reason").isNotNull()).select("shard", "line_no", "line", "reason") \
            .write.mode("errorifexists").parquet(quarantine_path)
    table = validated.where(F.col("reason").isNull()).select(
        F.get(F.col("fields"), 0).alias("word"),
        *[_parse_number(F.get(F.col("fields"), i + 1)).alias(l) for i, l in enumerate(likelihood_columns(classes))],
    )
    return Model(classes=tuple(classes), table=table, log_priors=read_priors(prior_lines_df, classes))


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a written text folder as (shard, line_no, line), numbered within each file."""
    from topicbayes.sources.line_files import number_text_lines

    return number_text_lines(spark, path).select(
        F.element_at(F.split("file", "/"), -1).alias("shard"), "line_no", F.col("text").alias("line")
    )
