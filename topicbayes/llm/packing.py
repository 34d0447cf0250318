"""Packing documents into training sequences of a fixed length with little padding.

Texts become token ids, long ones are cut, and the pieces are placed by minimum bin slack:
for a sequence, a subset-sum search over the lengths still available finds the fullest
combination, which is then removed.  Equal combinations are taken as often as the counts
allow, so the search works on the number of pieces of each length, at most one number per
length whatever the corpus size.  The pieces themselves never leave the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicbayes.llm.subwords import PieceEncoder, read_tokenizer
from topicbayes.llm.texts import id_and_text
from topicbayes.session import reliable

_BATCH = 256
#: Columns that tell pieces of equal length apart.
RANK = ("part", "place")


def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds part and place to a task's pieces: the task's number, and how many pieces of the same length it gave before.

    The two are written with the piece, so they hold once the result is stored.
    """
    part, seen = TaskContext.get().partitionId(), {}
    for batch in batches:
        lengths = batch["length"].to_numpy(zero_copy_only=False)
        order = np.argsort(lengths, kind="stable")
        values, first, counts = np.unique(lengths[order], return_index=True, return_counts=True)
        place = np.empty(len(lengths), np.int64)
        place[order] = np.arange(len(lengths)) - np.repeat(first, counts) + np.repeat([seen.get(v, 0) for v in values], counts)
        for value, count in zip(values, counts, strict=True):
            seen[value] = seen.get(value, 0) + int(count)
        yield pa.record_batch([*batch.columns, pa.array(np.full(len(lengths), part), pa.int64()), pa.array(place)], names=[*batch.schema.names, *RANK])


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, cached_words: int | None = None) -> DataFrame:
    """Each document's ids in pieces of at most ``capacity``.

    Returns doc_id, piece (from 0), start (ids before the piece), length, ids (little-endian
    unsigned 32-bit numbers), and part and place (see ``ranked``).  Every document ends with ``end_id``; a null text is an empty one, so
    it gives that id alone.  Only a document over ``capacity`` is cut: into full pieces, behind a
    first one that takes the rest.  Repeated rows and null doc_ids are packed like others.  A smaller
    number of ``cached_words`` saves memory in each worker and costs time.
    """
    source = read_tokenizer(docs.sparkSession, tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.of(source, cached_words)
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH):
                part = batch.slice(at, _BATCH)
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.ids(part["text"].fill_null("").to_pylist()), strict=True):
                    ids += end
                    n = len(ids) // 4
                    edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    rows += [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
                columns = zip(*rows, strict=True)
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    slim = id_and_text(docs)
    return slim.mapInArrow(lambda batches: ranked(cut(batches)), "doc_id long, piece int, start long, length long, ids binary, part long, place long")


def fullest(available: list[tuple[int, int]], capacity: int) -> list[tuple[int, int]]:
    """The combination of lengths with the largest total within ``capacity``, holding the longest one.

    ``available`` has (length, count), longest first.  Bit t of ``sums`` tells that total t can be
    made; the search ends early at a full sequence.  Returns (length, times).
    """
    first = available[0][0]
    sums, within = 1 << first, (1 << capacity + 1) - 1
    steps: list[tuple[int, int, int]] = []
    for k, (length, count) in enumerate(available):
        left, take = min(count - (k == 0), (capacity - first) // length), 1
        while left > 0 and not sums >> capacity:
            take = min(take, left)
            steps.append((length, take, sums))
            sums = (sums | sums << length * take) & within
            left, take = left - take, 2 * take
        if sums >> capacity:
            break
    total, chosen = sums.bit_length() - 1, {first: 1}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return sorted(chosen.items(), reverse=True)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go.

    Returns rows (length, from_rank, times, sequence, offset, sequences): of the pieces of that
    length, those ranked from ``from_rank`` on fill ``sequences`` sequences numbered from
    ``sequence``, ``times`` in each, side by side from ``offset``.
    """
    left = dict(sorted(counts.items(), reverse=True))
    used = dict.fromkeys(left, 0)
    sequence, slots = 0, []
    while left:
        chosen = fullest(list(left.items()), capacity)
        repeat = min(left[length] // times for length, times in chosen)
        offset = 0
        for length, times in chosen:
            slots.append((length, used[length], times, sequence, offset, repeat))
            used[length] += repeat * times
            left[length] -= repeat * times
            offset += length * times
            if not left[length]:
                del left[length]
        sequence += repeat
    return slots


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Gives every piece its ``sequence_id`` and ``offset``, gapless from 0, keeping its other columns.

    ``pieces`` needs a ``length`` from 1 to ``capacity``, and ``part`` and ``place``, which go.  Pieces of equal length are interchangeable;
    each gets a rank among them, and the rank its place.  Ranks come from per-task counts, so a length
    that a third of all pieces share needs no task of its own.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    stored = reliable(pieces, "packing-pieces")
    per_part = stored.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = reliable(per_part.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "packing-offsets")
    counts = {row["length"]: row["n"] for row in offsets.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if counts and not 0 < min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    slots = spark.sparkContext.broadcast(np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 6))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        table = slots.value
        length, rank = (np.asarray(x, np.int64) for x in (length, rank))
        span = np.int64(table[:, 1].max() + rank.max(initial=0) + 1)
        slot = table[np.searchsorted(table[:, 0] * span + table[:, 1], length * span + rank, "right") - 1]
        sequence, among = np.divmod(rank - slot[:, 1], slot[:, 2])
        return pa.StructArray.from_arrays([pa.array(slot[:, 3] + sequence), pa.array(slot[:, 4] + among * length)], names=["sequence_id", "offset"])

    ranked = stored.join(offsets.select("length", "part", "before"), ["length", "part"])
    placed = ranked.withColumn("at", place("length", F.col("before") + F.col("place")))
    return placed.select(*[c for c in pieces.columns if c not in RANK], "at.sequence_id", "at.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 1024, cached_words: int | None = None) -> DataFrame:
    """Packs whole documents: their pieces with ids, sequence_id and offset."""
    return pack_pieces(token_pieces(docs, tokenizer_path, end_id, capacity, cached_words), capacity)
