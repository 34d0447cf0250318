"""Finding benchmark texts inside training documents with a positional index.

The index stores, for every word that any test item uses, where it stands in each document.
The lists of an item's rarest words are intersected after shifting each by the word's place in
the item; what aligns is then compared word by word.  That gives exact phrases, and as proximity
matches the items most of whose words are in place without an exact phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicbayes.llm.texts import WordHasher, blocks, id_and_text
from topicbayes.session import reliable

#: Words are runs of letters, digits and non-ASCII characters.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
#: Bits of a map of hashed words or documents.  Its size is fixed; what shares a bit is looked at in vain.
MAP_BITS = 22
#: Of a window's RAREST rarest words, LINED_UP must stand at their distances before the words between are compared.
RAREST, LINED_UP = 3, 2
#: The part of a window's words that must be in place for a near match.
NEAR_SHARE = 0.75
#: Words of all test items up to which their table is broadcast (32 MB).
BROADCAST_WORDS = 1 << 22


def item_words(items: DataFrame) -> DataFrame:
    """The hashed words of each distinct test item with any: item_id and words (unsigned 64-bit numbers, as bytes)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SEPARATORS)
        for batch in batches:
            for row, offsets, data in blocks(batch["text"]):
                words, at = hasher.words(offsets, data)
                texts = [words[a:b].tobytes() for a, b in zip(at, at[1:], strict=False)]
                yield pa.record_batch([batch["item_id"].slice(row, len(texts)), pa.array(texts, pa.binary())], names=["item_id", "words"])

    slim = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    return slim.mapInArrow(read, "item_id string, words binary").where(F.length("words") > 0).distinct()


def item_terms(items: DataFrame) -> DataFrame:
    """One row per word of an item: item (its number), size (in words), place (from 0) and term."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, words in zip(batch["item"].to_pylist(), batch["words"].to_pylist(), strict=True):
                terms = np.frombuffer(words, np.int64)
                n = len(terms)
                columns = [np.full(n, item), np.full(n, n, np.int32), np.arange(n, dtype=np.int32), terms]
                yield pa.record_batch([pa.array(c) for c in columns], names=["item", "size", "place", "term"])

    return items.select("item", "words").mapInArrow(spread, "item long, size int, place int, term long")


def _cell(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - MAP_BITS)


def _map_of(table: DataFrame, hashed: Column) -> Broadcast:
    """A map with the bits of all hashes in a column set, packed."""
    used = np.zeros(1 << MAP_BITS, bool)
    used[[row[0] for row in table.select(_cell(hashed)).distinct().collect()]] = True
    return table.sparkSession.sparkContext.broadcast(np.packbits(used))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings of the given terms over whole documents: term, docs and places, one row per term and batch of texts.

    ``docs[i]`` holds the term as its word number ``places[i]``.  A frequent term has many rows, so
    its list never has to fit one task.
    """
    wanted = _map_of(terms, F.col("term"))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, used = WordHasher(SEPARATORS), np.unpackbits(wanted.value).astype(bool)
        for batch in batches:
            ids, kept = batch["doc_id"].to_numpy(zero_copy_only=False), []
            for row, offsets, data in blocks(batch["text"]):
                words, at = hasher.words(offsets, data)
                chosen = np.flatnonzero(used[words >> np.uint64(64 - MAP_BITS)])
                text = np.searchsorted(at, chosen, "right") - 1
                kept.append((words[chosen].view(np.int64), ids[row + text], (chosen - at[text]).astype(np.int32)))
            if not kept:
                continue
            term, doc, place = (np.concatenate(x) for x in zip(*kept, strict=True))
            order = np.argsort(term, kind="stable")
            distinct, first = np.unique(term[order], return_index=True)
            edges = pa.array(np.append(first, len(term)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(edges, pa.array(x[order])) for x in (doc, place)]
            yield pa.record_batch([pa.array(distinct), *lists], names=["term", "docs", "places"])

    slim = id_and_text(docs.where(F.col("doc_id").isNotNull()))
    return slim.mapInArrow(post, "term long, docs array<long>, places array<int>")


def aligned(index: DataFrame, terms: DataFrame, window: int) -> DataFrame:
    """Where an item may stand in a document: doc_id, item and shift (the document's word at the item's start).

    A window is ``window`` consecutive words of an item, or all of a shorter one.  Words that no
    document holds are passed over.  Of a window's three rarest other words two must stand at their
    distances, so one changed word never hides a window; of fewer, all must.
    """
    sizes = index.groupBy("term").agg(F.sum(F.size("places")).alias("n"))
    counted = terms.join(sizes, "term").select("item", "size", "place", "term", "n")
    first, last = F.greatest(F.col("place") - (window - 1), F.lit(0)), F.greatest(F.least(F.col("place"), F.col("size") - window), F.lit(0))
    in_windows = counted.select("*", F.explode(F.sequence(first, last)).alias("start"))
    rarity = Window.partitionBy("item", "start").orderBy("n", "place")
    rare = reliable(in_windows.withColumn("rank", F.row_number().over(rarity)).where(F.col("rank") <= RAREST), "rare-words")
    needed = rare.groupBy("item", "start").agg(F.sort_array(F.collect_set("place")).alias("needed"))
    needed = needed.groupBy("item").agg(F.collect_set("needed").alias("needed"))
    anchors = rare.select("item", "place", "term").distinct()
    postings = index.join(anchors, "term").select("item", "place", F.explode(F.arrays_zip("docs", "places")).alias("p"))
    lines = postings.groupBy("item", F.col("p.docs").alias("doc_id"), (F.col("p.places") - F.col("place")).alias("shift"))
    lines = lines.agg(F.collect_set("place").alias("present"))
    enough = lambda places: F.size(F.array_intersect(places, F.col("present"))) >= F.when(F.size(places) == RAREST, LINED_UP).otherwise(F.size(places))
    return lines.join(_small(needed, terms), "item").where(F.exists("needed", enough)).select("doc_id", "item", "shift")


def _small(of_items: DataFrame, terms: DataFrame) -> DataFrame:
    """A table with a few numbers for each word of the items, to be broadcast if the items are small, so that no item needs a task of its own."""
    return F.broadcast(of_items) if terms.count() <= BROADCAST_WORDS else of_items


def compare(docs: DataFrame, candidates: DataFrame, window: int) -> DataFrame:
    """Compares documents with the items aligned to them, word by word.

    Returns doc_id, text_hash, n_hit (words inside exact windows), items (ids with exact windows) and
    near_items (ids without one).
    """
    items = F.collect_list(F.struct("item_id", "words", "shift")).alias("items")
    by_doc = reliable(candidates.groupBy("doc_id").agg(items), "aligned")
    wanted = _map_of(by_doc, F.xxhash64("doc_id"))

    @F.arrow_udf("boolean")
    def aligned_to_any(cells: pa.Array) -> pa.Array:
        return pa.array(np.unpackbits(wanted.value)[np.asarray(cells)].astype(bool))

    @F.arrow_udf("struct<n_hit: long, items: array<string>, near_items: array<string>>")
    def check(texts: pa.Array, items: pa.Array) -> pa.Array:
        hasher, out = WordHasher(SEPARATORS), []
        for row, offsets, data in blocks(texts):
            words, at = hasher.words(offsets, data)
            for k in range(len(offsets) - 1):
                own = words[at[k] : at[k + 1]]
                hit, exact, near = np.zeros(len(own), bool), set(), set()
                for item in items[row + k].as_py():
                    other, shift = np.frombuffer(item["words"], np.uint64), item["shift"]
                    start, end = max(shift, 0), min(shift + len(other), len(own))
                    same = np.zeros(len(other) + 2, bool)
                    same[start - shift + 1 : end - shift + 1] = own[start:end] == other[start - shift : end - shift]
                    edges = np.flatnonzero(same[1:] != same[:-1])
                    width = min(window, len(other))
                    in_place = np.concatenate([[0], np.cumsum(same[1:-1])])
                    if (in_place[width:] - in_place[:-width]).max() >= NEAR_SHARE * width:
                        near.add(item["item_id"])
                    for a, b in zip(edges[::2], edges[1::2], strict=True):
                        if b - a >= min(window, len(other)):
                            hit[shift + a : shift + b] = True
                            exact.add(item["item_id"])
                out.append({"n_hit": int(hit.sum()), "items": sorted(exact), "near_items": sorted(near - exact)})
        return pa.array(out, pa.struct([("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("near_items", pa.list_(pa.string()))]))

    texts = id_and_text(docs.where(F.col("doc_id").isNotNull()))
    # Stored, so that no task needs Python workers for both functions at once.
    joined = reliable(texts.where(aligned_to_any(_cell(F.xxhash64("doc_id")))), "aligned-texts").join(by_doc, "doc_id")
    return joined.select("doc_id", F.xxhash64("text").alias("text_hash"), check("text", "items").alias("found")).select("doc_id", "text_hash", "found.*").distinct()


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 13, share: float = 0.05) -> DataFrame:
    """Adds to every document how much of it is benchmark text.

    ``items`` has item_id and text.  New columns: n_words, n_hit, items, near_items and contaminated,
    which is true when exact windows cover at least ``share`` of the words.  A null text has no
    words, and a document without doc_id is never looked up, so neither is contaminated.  Items that
    are null, empty or repeated add nothing.  All columns of ``docs`` stay, and rows one for one.
    """
    tests = reliable(item_words(items).withColumn("item", F.monotonically_increasing_id()), "test-items")
    terms = item_terms(tests)
    index = reliable(build_index(docs, terms), "positional-index")
    found = compare(docs, aligned(index, terms, window).join(_small(tests, terms), "item"), window)
    new = ("n_words", "n_hit", "items", "near_items", "contaminated")
    rest = [c for c in docs.columns if c not in new]
    text = F.col("text").cast("string")
    counts = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    counted = docs.select(*rest, counts.alias("n_words"), F.xxhash64(text).alias("\0hash"))
    found = found.select(F.col("doc_id").alias("\0id"), F.col("text_hash").alias("\0text"), "n_hit", "items", "near_items")
    joined = counted.join(found, (F.col("doc_id") == F.col("\0id")) & (F.col("\0hash") == F.col("\0text")), "left")
    none = F.array().cast("array<string>")
    hits = [F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items")]
    counted = joined.select(*rest, "n_words", *hits)
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= share * F.col("n_words")))


def item_digest(items: Column) -> Column:
    """Hexadecimal digest of the sorted item ids, joined by commas."""
    return F.sha2(F.array_join(F.array_sort(items), ","), 256)
