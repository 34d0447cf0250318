"""Passages that occur in several places, found by content-defined chunking.

A rolling gear hash over the last bytes decides where a chunk ends, so chunk edges move with
the text and an insertion changes only the chunks around it.  Chunks with equal digests are
copies, and copies that are neighbours in both places join into one run.  The copied passage reaches a little further
than its whole chunks: on both sides the text is compared with that around the first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType
from pyspark.sql.window import Window

from topicbayes.llm.texts import MULTIPLIER, blocks, id_and_text, mix, salts
from topicbayes.session import reliable

#: Bytes that the rolling hash sees, and bounds of a chunk's length.  A chunk ends where the hash's top bits are 0.
REACH, SMALLEST, LARGEST, TOP_BITS = 16, 16, 512, 5
#: Characters beside a run that are compared with those beside its first occurrence.  One chunk in 300 is longer.
BESIDE = 256
GEAR = (salts(256, seed=3) >> np.uint64(32)).astype(np.uint32)


def chunk_edges(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Where the chunks of a block of texts start, with the end of the block last.

    An edge needs a zero hash, no other such place within SMALLEST bytes before it, and a whole
    character on either side.  Longer stretches without an edge are cut every LARGEST bytes.
    """
    rolling, reach = GEAR[data], 1
    while reach < REACH:
        rolling[reach:] = rolling[reach:] + (rolling[:-reach] << np.uint32(reach))
        reach *= 2
    found = np.flatnonzero(rolling >> np.uint32(32 - TOP_BITS) == 0) + 1
    found = found[(found < len(data))]
    text = np.searchsorted(offsets, found, "right") - 1
    found = found[found - offsets[text] >= REACH]
    found = found[np.diff(found, prepend=-SMALLEST) >= SMALLEST]
    edges = np.unique(np.concatenate([found, offsets]))
    gaps = np.diff(edges)
    extra = np.repeat(edges[:-1], (gaps - 1) // LARGEST)
    nth = np.arange(len(extra)) - np.repeat(np.flatnonzero(np.append(True, extra[1:] != extra[:-1])), np.unique(extra, return_counts=True)[1]) if len(extra) else extra
    edges = np.unique(np.concatenate([edges, extra + (nth + 1) * LARGEST]))
    while len(inside := np.flatnonzero((data[np.minimum(edges, len(data) - 1)] & 0xC0 == 0x80) & (edges < len(data)))):
        edges[inside] += 1
    return np.unique(edges)


def chunks(docs: DataFrame) -> DataFrame:
    """Every chunk of every text: doc_id, start and end (code points), and digest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"]
            for row, offsets, data in blocks(batch["text"]):
                if not len(data):
                    continue
                edges = chunk_edges(offsets, data)
                starts, lengths = edges[:-1], np.diff(edges)
                place = np.arange(len(data)) - np.repeat(starts, lengths)
                powers = np.cumprod(np.full(lengths.max(), MULTIPLIER, np.uint64))
                digests = mix(np.add.reduceat(salts(256)[data] * powers[place], starts) + lengths.astype(np.uint64))
                chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                text = np.searchsorted(offsets, starts, "right") - 1
                begin = chars[offsets[text]]
                columns = [chars[starts] - begin, chars[edges[1:]] - begin]
                yield pa.record_batch(
                    [ids.take(pa.array(row + text)), *[pa.array(c.astype(np.int32)) for c in columns], pa.array(digests.view(np.int64))],
                    names=["doc_id", "start", "end", "digest"],
                )

    return docs.mapInArrow(cut, "doc_id long, start int, end int, digest long")


def surroundings(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The text beside each of ``places`` (doc_id, place, ahead): read away from it, forwards if ``ahead`` and backwards if not."""
    wanted = places.groupBy("doc_id").agg(F.collect_set(F.struct("place", "ahead")).alias("places"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "places")), strict=True):
                for at in found:
                    place = at["place"]
                    rows.append((doc_id, place, at["ahead"], text[place : place + BESIDE] if at["ahead"] else text[max(0, place - BESIDE) : place][::-1]))
            columns = zip(*rows, strict=True) if rows else ((),) * 4
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.bool_(), pa.string()), strict=True)], names=["doc_id", "place", "ahead", "beside"])

    return docs.join(wanted, "doc_id").mapInArrow(read, "doc_id long, place int, ahead boolean, beside string")


@F.arrow_udf(IntegerType())
def shared_length(left: pa.Array, right: pa.Array) -> pa.Array:
    """How many characters two strings have in common from their beginning on."""
    return pa.array([len(commonprefix(pair)) for pair in zip(left.to_pylist(), right.to_pylist(), strict=True)], pa.int32())


def copied_runs(found: DataFrame) -> DataFrame:
    """Chunks that occur earlier, joined where they are neighbours there too: doc_id, start, end, head and tail.

    ``head`` and ``tail`` tell where the first and the last chunk occur first, as doc_id, start and end.
    """
    here = F.struct("doc_id", "start", "end")
    copied = found.groupBy("digest").agg(F.min(here).alias("first"), F.max(here).alias("last")).where(F.col("first") != F.col("last"))
    copies = found.join(copied.select("digest", "first"), "digest").where(here != F.col("first")).select("doc_id", "start", "end", "first").distinct()
    in_text = Window.partitionBy("doc_id").orderBy("start")
    before = F.lag(F.struct("end", "first.doc_id", F.col("first.end").alias("first_end"))).over(in_text)
    begins = ~before.eqNullSafe(F.struct(F.col("start").alias("end"), "first.doc_id", F.col("first.start").alias("first_end")))
    runs = copies.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(in_text))
    ends = [F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("first", "start").alias("head"), F.max_by("first", "start").alias("tail")]
    return runs.groupBy("doc_id", "run").agg(*ends).drop("run")


def find_repeats(docs: DataFrame, shortest: int = 100) -> DataFrame:
    """Passages of at least ``shortest`` characters that occur earlier in the corpus.

    Returns doc_id, start and end (code points, end exclusive), first_doc_id and first_start: an
    earlier place of the passage's beginning.  The first occurrence itself is not listed, so
    cutting the listed passages keeps one copy of each.  Passages that touch or overlap are one.
    A passage is found if it holds a whole chunk.  Chunks have some 45 bytes, so nearly all
    passages of 250 characters do, and about two in three of 100.  Digests have 64 bits.  Texts that
    are null or empty have no passages, documents without doc_id are left out, and repeated rows
    are one document.
    """
    slim = id_and_text(docs.where(F.col("doc_id").isNotNull()))
    runs = reliable(copied_runs(reliable(chunks(slim), "chunks")), "copied-runs")
    side = lambda ahead, place, first, other: F.struct(F.lit(ahead).alias("ahead"), F.col(place).alias("place"), F.col(f"{first}.doc_id").alias("first_id"), F.col(f"{first}.{other}").alias("first_place"))
    sides = runs.select("doc_id", "start", F.inline(F.array(side(False, "start", "head", "start"), side(True, "end", "tail", "end"))))
    places = sides.select("doc_id", "place", "ahead").unionByName(sides.select(F.col("first_id").alias("doc_id"), F.col("first_place").alias("place"), "ahead"))
    beside = reliable(surroundings(slim, places).dropDuplicates(["doc_id", "place", "ahead"]), "surroundings")
    both = sides.join(beside, ["doc_id", "place", "ahead"]).join(beside.toDF("first_id", "first_place", "ahead", "first_beside"), ["first_id", "first_place", "ahead"])
    reach = both.select("doc_id", "start", "ahead", shared_length("beside", "first_beside").alias("more"))
    reach = reach.groupBy("doc_id", "start").agg(*[F.max(F.when(F.col("ahead") == ahead, F.col("more"))).alias(name) for name, ahead in (("before", False), ("after", True))])
    # In its own text a copy may reach back to the end of the chunk it repeats, which so stays whole.
    room = F.when(F.col("head.doc_id") == F.col("doc_id"), F.col("start") - F.col("head.end"))
    whole = runs.join(reach, ["doc_id", "start"]).withColumn("before", F.least("before", room))
    whole = whole.select("doc_id", (F.col("start") - F.col("before")).alias("start"), (F.col("end") + F.col("after")).alias("end"),
                         F.struct("head.doc_id", (F.col("head.start") - F.col("before")).alias("start")).alias("first"))
    return _joined(whole.where(F.col("end") - F.col("start") >= shortest))


def _joined(passages: DataFrame) -> DataFrame:
    """Passages of a text that touch or overlap, as one."""
    in_text = Window.partitionBy("doc_id").orderBy("start", "end")
    before = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    begins = passages.withColumn("begins", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
    runs = begins.withColumn("run", F.sum("begins").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    joined = runs.groupBy("doc_id", "run").agg(F.min(F.struct("start", "first")).alias("head"), F.max("end").alias("end"))
    return joined.select("doc_id", "head.start", "end", F.col("head.first.doc_id").alias("first_doc_id"), F.col("head.first.start").alias("first_start"))


def remove_repeats(docs: DataFrame, shortest: int = 100) -> DataFrame:
    """The documents without the passages that ``find_repeats`` lists; all rows and columns stay."""
    spans = find_repeats(docs, shortest).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("\0spans"))
    joined = docs.join(spans.withColumnRenamed("doc_id", "\0id"), F.col("doc_id") == F.col("\0id"), "left")
    edges = F.concat(F.array(F.lit(0)), F.col("\0spans.end"))
    ends = F.concat(F.col("\0spans.start"), F.array(F.length("text")))
    kept = F.array_join(F.transform(F.arrays_zip(edges.alias("a"), ends.alias("b")), lambda p: F.substring(F.col("text"), p["a"] + 1, p["b"] - p["a"])), "")
    return joined.withColumn("text", F.when(F.col("\0spans").isNull(), F.col("text")).otherwise(kept)).select(*docs.columns)
