"""Near-duplicate documents: min-hash bands, sequential Bayesian pruning, exact confirmation.

Documents are sets of word shingles.  Equal sets are one set from the start.  Sets that share a
band of min-hashes are candidates.  A candidate pair's signatures are compared batch by batch,
and it is dropped as soon as the posterior probability of being similar enough falls below a
chosen miss probability.  The rest is confirmed on the full sets.

A group of thousands of near copies would have millions of pairs.  Each band's bucket is first
linked through one member; the components found so decide most of it.  Only sets outside a
bucket's largest component are then compared with the rest of the bucket, in blocks, so every
candidate pair that could still join two components is looked at, and no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicbayes.llm.components import connected_components
from topicbayes.llm.texts import WordHasher, blocks, id_and_text, salts, shingles
from topicbayes.session import reliable

#: Min-hashes of a signature; the first BANDS * BAND_ROWS of them make the bands.
HASHES, BANDS, BAND_ROWS, BATCH = 240, 24, 5, 40
#: Sets, and shingles of all its sets, that a block compared with another holds on average.
BLOCK, BLOCK_SHINGLES = 512, 1 << 20
SEPARATORS = b" \t\n\v\f\r"

_FACTORS = (salts(HASHES, seed=7) >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)


def signature(members: np.ndarray) -> np.ndarray:
    """The last byte of each hash function's smallest value over a set of 64-bit shingle hashes.

    Different values share a byte once in 256 times, which can only add candidates.
    """
    short = (members >> np.uint64(32)).astype(np.uint32) ^ members.astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for a in range(0, len(short), 2048):
        np.minimum(least, (short[a : a + 2048] * _FACTORS).min(1), out=least)
    return least.astype(np.uint8)


def least_matches(similarity: float, miss: float) -> np.ndarray:
    """How many of the first n min-hashes must match, for each n from 0 to HASHES.

    With a uniform prior, m matches in n leave the similarity a Beta(m + 1, n - m + 1)
    distribution.  Its mass from ``similarity`` on is the chance of at most m successes in n + 1
    trials; fewer matches than listed leave less than ``miss``.
    """
    table = np.zeros(HASHES + 1, np.int64)
    for n in range(1, HASHES + 1):
        mass, m = 0.0, 0
        while m <= n:
            mass += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
            if mass >= miss:
                break
            m += 1
        table[n] = m
    return table


def prune(left: np.ndarray, right: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Positions of the signature pairs that survive every batch."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for a in range(0, HASHES, BATCH):
        matches += (left[alive, a : a + BATCH] == right[alive, a : a + BATCH]).sum(1)
        kept = matches >= needed[min(a + BATCH, HASHES)]
        alive, matches = alive[kept], matches[kept]
    return alive


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """For every row its doc_id, n_shingles, digest of the set, and signature."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SEPARATORS)
        for batch in batches:
            for row, offsets, data in blocks(batch["text"]):
                found, at = hasher.words(offsets, data)
                sets = [shingles(found[a:b], words) for a, b in zip(at, at[1:], strict=False)]
                yield pa.record_batch(
                    [
                        batch["doc_id"].slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                        pa.array([signature(s).tobytes() for s in sets], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "digest", "signature"],
                )

    slim = id_and_text(docs)
    return slim.mapInArrow(read, "doc_id long, n_shingles long, digest binary, signature binary")


def full_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """For the documents in ``ids`` their signature, and their whole shingle sets as packed 64-bit hashes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SEPARATORS)
        for batch in batches:
            for row, offsets, data in blocks(batch["text"]):
                found, at = hasher.words(offsets, data)
                sets = [shingles(found[a:b], words) for a, b in zip(at, at[1:], strict=False)]
                columns = [pa.array([x.tobytes() for x in column], pa.binary()) for column in (map(signature, sets), sets)]
                yield pa.record_batch([batch["doc_id"].slice(row, len(sets)), *columns], names=["id", "signature", "members"])

    slim = id_and_text(docs).join(ids.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    return slim.mapInArrow(read, "id long, signature binary, members binary")


def similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` hundredths of their union."""
    if 100 * min(len(left), len(right)) < percent * max(len(left), len(right)):
        return False
    place = np.minimum(np.searchsorted(right, left), len(right) - 1)
    both = int(np.count_nonzero(right[place] == left))
    return 100 * both >= percent * (len(left) + len(right) - both)


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that are similar by their full sets."""

    @F.arrow_udf("boolean")
    def check(left: pa.Array, right: pa.Array) -> pa.Array:
        both = zip(left, right, strict=True)
        return pa.array([similar(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), percent) for a, b in both], pa.bool_())

    members = sets.select("id", "members")
    left, right = members.toDF("a", "left"), members.toDF("b", "right")
    return pairs.join(left, "a").join(right, "b").where(check("left", "right")).select("a", "b")


def _pruned(pairs: DataFrame, sets: DataFrame, needed: np.ndarray) -> DataFrame:
    @F.arrow_udf("boolean")
    def survives(left: pa.Array, right: pa.Array) -> pa.Array:
        both = [np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, HASHES) for x in (left, right)]
        kept = np.zeros(len(left), bool)
        kept[prune(*both, needed)] = True
        return pa.array(kept)

    signatures = sets.select("id", "signature")
    left, right = signatures.toDF("a", "left"), signatures.toDF("b", "right")
    return pairs.join(left, "a").join(right, "b").where(survives("left", "right")).select("a", "b")


def _across_components(buckets: DataFrame, components: DataFrame, sets: DataFrame, needed: np.ndarray, percent: int) -> DataFrame:
    """Links between different components that share a bucket, at least one for each set and component it is similar to.

    A bucket is cut into blocks, and each pair of blocks is compared in a row of its own; most buckets
    are a single block.
    """
    members = buckets.join(components, F.col("id") == F.col("node"), "left").select("band", "key", "id", "n", F.coalesce("component", "id").alias("component"))
    parts = members.groupBy("band", "key", "component").agg(F.count("*").alias("sets"), F.sum("n").alias("n"))
    mixed = parts.groupBy("band", "key").agg(F.max(F.struct("sets", "component")).alias("top"), F.sum("sets").alias("sets"), F.sum("n").alias("n"), F.count("*").alias("parts"))
    blocks_needed = F.ceil(F.greatest(F.col("sets") / BLOCK, F.col("n") / BLOCK_SHINGLES))
    mixed = mixed.where("parts > 1").select("band", "key", F.col("top.component").alias("main"), blocks_needed.alias("blocks"))
    placed = members.drop("n").join(mixed, ["band", "key"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).join(sets, "id")
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cell = ["band", "key", "main", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")]
    cells = paired.groupBy(*cell).agg(F.collect_list(F.struct("id", "component", "block", "signature", "members")).alias("sets"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for band, main, first, second, rows in zip(*(batch[c].to_pylist() if c != "sets" else batch[c] for c in ("band", "main", "first", "second", "sets")), strict=True):
                ids, parts, blocks_of = (rows.values.field(c).to_numpy() for c in ("id", "component", "block"))
                signs = np.frombuffer(b"".join(rows.values.field("signature").to_pylist()), np.uint8).reshape(-1, HASHES)
                full = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows.values.field("members")]
                outside = np.flatnonzero(parts != main)
                found: dict[tuple[int, int], int] = {}
                for a in range(0, len(outside), 64):
                    own = outside[a : a + 64]
                    wanted = (parts[own, None] != parts) & ((parts == main) | (ids[own, None] < ids)) & ((first == second) | (blocks_of[own, None] != blocks_of))
                    i, j = np.nonzero(wanted)
                    i = own[i]
                    alive = prune(signs[i], signs[j], needed)
                    i, j = i[alive], j[alive]
                    bands = (signs[i, : band * BAND_ROWS] == signs[j, : band * BAND_ROWS]).reshape(len(i), band, BAND_ROWS)
                    new = ~bands.all(2).any(1)
                    for x, y in zip(i[new].tolist(), j[new].tolist(), strict=True):
                        if (x, parts[y]) not in found and similar(full[x], full[y], percent):
                            found[x, parts[y]] = ids[y]
                yield pa.record_batch([pa.array([ids[x] for x, _ in found], pa.int64()), pa.array(list(found.values()), pa.int64())], names=["a", "b"])

    return cells.select("band", "main", "first", "second", "sets").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, miss: float = 1e-5) -> DataFrame:
    """Groups documents whose shingle sets share at least ``percent`` hundredths of their union.

    Returns for every row doc_id, n_shingles, component_id (the smallest doc_id its group reaches) and
    kept (whether it is that document).  A shingle is ``words`` consecutive words; a shorter text is
    one shingle.  A text that is null or has no words has an empty set and is alone.  ``miss`` bounds
    the chance that pruning loses a similar pair.  A row without doc_id is kept, its component null.
    Rows that repeat a doc_id share its component and are both marked as kept.
    """
    every = reliable(shingle_sets(docs, words), "shingle-sets")
    heads = every.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("head"))
    heads = reliable(heads, "distinct-sets")
    signatures = every.join(heads.where("head IS NOT NULL").select(F.col("head").alias("doc_id"), F.col("digest").alias("own")), "doc_id")
    signatures = signatures.where("digest = own").select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "signature").dropDuplicates(["id"])
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.struct(i.alias("band"), F.xxhash64(i, F.substring("signature", i * BAND_ROWS + 1, F.lit(BAND_ROWS))).alias("key")))
    keyed = signatures.select("id", "n", F.explode(bands).alias("b")).select("id", "n", "b.*")
    shared = keyed.groupBy("band", "key").agg(F.min_by("id", F.xxhash64("id", "key")).alias("centre"), F.count("*").alias("sets")).where("sets > 1").drop("sets")
    buckets = reliable(keyed.join(shared, ["band", "key"]), "buckets")
    ids = buckets.select("id").distinct()
    sets = reliable(full_sets(docs, ids, words).dropDuplicates(["id"]), "full-sets")
    needed = least_matches(percent / 100, miss)
    stars = buckets.where("id != centre").select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()
    links = reliable(confirm(reliable(_pruned(stars, sets, needed), "candidates"), sets, percent), "similar")
    components = connected_components(links)
    more = _across_components(buckets, components, sets, needed, percent)
    components = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    named = heads.join(components, F.col("head") == F.col("node"), "left").select("digest", F.coalesce("component", "head").alias("component"))
    joined = every.drop("signature").join(named, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    found = joined.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
