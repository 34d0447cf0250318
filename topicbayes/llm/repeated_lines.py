"""Lines that several documents share, dropped everywhere but in one of them.

Licence texts, menus and footers recur line by line.  Each line is reduced to a key that
ignores case and surrounding white space, and the key to a digest.  Digests are counted over
the whole corpus, and only the places of dropped lines travel back to the documents.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from topicbayes.llm.texts import bound_batches
from topicbayes.session import reliable

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITE_SPACE = " \t\n\v\f\r"
#: A key on more than one in this many lines is common.  So at most this many keys are, and they can be broadcast.
COMMON_SHARE = 1000


def line_key(line: Column) -> Column:
    """A line without white space at its ends, A to Z as a to z."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def line_digests(docs: DataFrame, shortest: int) -> DataFrame:
    """Every line whose key has at least ``shortest`` characters: doc_id, digest of the text, place (from 0) and digest of the key."""
    text = F.coalesce("text", F.lit(""))
    lines = docs.select("doc_id", F.xxhash64(text).alias("body"), F.posexplode(F.split(text, "\n", -1)).alias("place", "line"))
    keys = lines.select("doc_id", "body", "place", line_key(F.col("line")).alias("key")).where(F.length("key") >= shortest)
    return keys.select("doc_id", "body", "place", F.unhex(F.md5("key")).alias("digest"))


def surplus_lines(lines: DataFrame, documents: int) -> DataFrame:
    """The places to drop in each text: doc_id, body and places.

    A key counts once for each document, and only its first document keeps it.  The lines of
    common keys meet their key in a broadcast, so no key needs a task of its own.
    """
    per_document = lines.groupBy("digest", "doc_id").agg(F.count("*").alias("lines"))
    per_key = per_document.groupBy("digest").agg(F.count("*").alias("documents"), F.sum("lines").alias("lines"), F.min("doc_id").alias("first"))
    shared = reliable(per_key.where(F.col("documents") >= documents), "shared-lines")
    is_common = F.col("lines") > lines.count() / COMMON_SHARE
    common = shared.where(is_common).select("digest", F.struct("first").alias("common"))
    marked = lines.join(F.broadcast(common), "digest", "left")
    others = marked.where("common IS NULL").join(shared.where(~is_common).select("digest", "first"), "digest")
    found = marked.where("common IS NOT NULL").select("doc_id", "body", "place", "common.first").unionByName(others.select("doc_id", "body", "place", "first"))
    return found.where(~F.col("doc_id").eqNullSafe(F.col("first"))).groupBy("doc_id", "body").agg(F.collect_set("place").alias("places"))


@F.arrow_udf(StringType())
def _without(text: pa.Array, places: pa.Array) -> pa.Array:
    """Each text without the lines at ``places``; null stays null."""
    kept = []
    for body, dropped in zip(text.to_pylist(), places.to_pylist(), strict=True):
        lines, dropped = (body or "").split("\n"), set(dropped or ())
        kept.append("\n".join(line for place, line in enumerate(lines) if place not in dropped) if body is not None else None)
    return pa.array(kept, pa.string())


def drop_repeated_lines(docs: DataFrame, shortest: int = 10, documents: int = 2) -> DataFrame:
    """Drops lines found in at least ``documents`` documents from all but the one with the smallest doc_id.

    Returns for every row doc_id, text (what is left), n_lines (before dropping) and n_dropped.
    Lines end at a line feed, and lines whose key is shorter than ``shortest`` characters stay.  A
    line that repeats within one document is not a repeat across documents.  A null text is one
    empty line.  Rows with the same doc_id are one document, and so are all rows without one, which
    comes last.  Other columns are not read.
    """
    bound_batches(docs.sparkSession)
    slim = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = reliable(line_digests(slim, shortest), "line-digests")
    surplus = surplus_lines(lines, documents).select(F.col("doc_id").alias("id"), F.col("body").alias("of"), "places")
    joined = slim.join(surplus, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("of")), "left")
    cut = _without(F.when(F.col("places").isNotNull(), F.col("text")), "places")
    n_lines = F.length("text") - F.length(F.translate("text", "\n", "")) + 1
    return joined.select(
        "doc_id", F.coalesce(cut, "text").alias("text"), n_lines.cast("long").alias("n_lines"),
        F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("long").alias("n_dropped"),
    )
