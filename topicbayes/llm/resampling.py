"""Drawing the documents that look most like a target collection, by hashed importance weights.

A text's features are its words and pairs of neighbouring words, hashed into a fixed number of
buckets.  A bucket's gain tells how much more often the target collection uses it than the
corpus does; a document's weight is its features' mean gain.  Adding Gumbel noise to the weights
and taking the highest scores draws documents without replacement in proportion to their weights.

Hashing goes through two tiers.  A broadcast vocabulary holds the checksum of every frequent
word and the bucket of every frequent pair.  Other features are hashed where they are met, a
pair from the checksum of its first word on.  Both tiers give the same buckets, so the totals
are exact whatever the vocabulary holds.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicbayes.llm.texts import id_and_text
from topicbayes.session import reliable

#: Bytes of a text whose words are handled at a time.
PIECE_BYTES = 1 << 20
#: Words and pairs that a task reports as its most frequent, and those of the broadcast vocabulary.
REPORTED_WORDS, REPORTED_PAIRS, FREQUENT_WORDS, FREQUENT_PAIRS = 2_000, 4_000, 20_000, 60_000
#: Features that a task counts before it lets go of the rarer ones, and the longest word of the vocabulary in bytes.
HELD, LONGEST = 300_000, 64

# Letters, digits and all bytes of non-ASCII characters make words; A to Z count as a to z.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def word_runs(text: bytes) -> Iterator[tuple[list[bytes], list[tuple[bytes, bytes]]]]:
    """The words of a text and its pairs of neighbouring words, a piece at a time."""
    text, at, last = text.translate(_FOLDED), 0, []
    while at < len(text):
        end = text.find(b" ", at + PIECE_BYTES)
        end = len(text) if end < 0 else end
        words = text[at:end].split()
        chain = last + words
        yield words, list(zip(chain, chain[1:]))
        at, last = end, chain[-1:]


class WordStates(dict):
    """The checksum of each word: of frequent ones from the table, of others when asked."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class PairBuckets(dict):
    """The bucket of each pair: of frequent ones from the table, of others from the first word's checksum on."""

    def __init__(self, table: dict[tuple[bytes, bytes], int], states: WordStates, buckets: int):
        super().__init__(table)
        self.states, self.buckets = states, buckets

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.states[pair[0]]) % self.buckets


@dataclass
class Vocabulary:
    """The frequent features, and how many buckets all features share."""

    words: dict[bytes, int]
    pairs: dict[tuple[bytes, bytes], int]
    buckets: int

    def tables(self) -> tuple[WordStates, PairBuckets]:
        states = WordStates(self.words)
        return states, PairBuckets(self.pairs, states, self.buckets)


def feature_buckets(text: bytes, states: WordStates, pairs: PairBuckets) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece of a text, its number of words and the buckets of all its features."""
    for words, neighbours in word_runs(text):
        of_words = np.fromiter(map(states.__getitem__, words), np.int64, len(words)) % pairs.buckets
        of_pairs = np.fromiter(map(pairs.__getitem__, neighbours), np.int64, len(neighbours))
        yield len(words), np.concatenate([of_words, of_pairs])


def texts_of(batch: pa.RecordBatch) -> Iterator[bytes]:
    """The texts of a batch as UTF-8, one at a time; null is empty."""
    return (value.as_buffer().to_pybytes() if value.is_valid else b"" for value in batch["text"].cast(pa.binary()))


def frequent_features(docs: DataFrame, buckets: int) -> Vocabulary:
    """The corpus's most frequent words and pairs, from the most frequent ones of every task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes] = Counter()
        pairs: Counter[tuple[bytes, bytes]] = Counter()
        for batch in batches:
            for text in texts_of(batch):
                for found, neighbours in word_runs(text):
                    words.update(found)
                    pairs.update(neighbours)
                    words, pairs = (Counter(dict(c.most_common(HELD // 4))) if len(c) > HELD else c for c in (words, pairs))
        top = [((w,), n) for w, n in words.most_common(REPORTED_WORDS)] + pairs.most_common(REPORTED_PAIRS)
        top = [(b" ".join(feature), len(feature), n) for feature, n in top if max(map(len, feature)) <= LONGEST]
        columns = zip(*top, strict=True) if top else ((), (), ())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int32(), pa.int64()), strict=True)], names=["feature", "words", "n"])

    found = docs.select("text").mapInArrow(count, "feature binary, words int, n long")
    totals = reliable(found.groupBy("feature", "words").agg(F.sum("n").alias("n")), "frequent-features")
    most = lambda words, n: [bytes(r["feature"]) for r in totals.where(F.col("words") == words).orderBy(F.desc("n"), "feature").limit(n).collect()]
    return Vocabulary(
        {word: crc32(word) for word in most(1, FREQUENT_WORDS)},
        {tuple(pair.split(b" ")): crc32(pair) % buckets for pair in most(2, FREQUENT_PAIRS)}, buckets,
    )


def bucket_totals(docs: DataFrame, vocabulary: Broadcast) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    buckets = vocabulary.value.buckets

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, totals = vocabulary.value.tables(), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in texts_of(batch):
                for _, found in feature_buckets(text, *tables):
                    np.add.at(totals, found, 1)
        used = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    counted = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, np.int64)
    for row in counted.collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed share in the target and in the corpus, rounded down."""
    buckets, of_corpus, of_target = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = (((int(t) + 1) * (of_corpus + buckets)) / ((int(s) + 1) * (of_target + buckets)) for s, t in zip(corpus, target, strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def document_weights(docs: DataFrame, vocabulary: Broadcast, gains: np.ndarray) -> DataFrame:
    """For every row doc_id, n_words, n_features and weight, its features' mean gain rounded down (0 without features)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = vocabulary.value.tables()
        for batch in batches:
            rows = []
            for text in texts_of(batch):
                n_words = n_features = total = 0
                for words, found in feature_buckets(text, *tables):
                    n_words, n_features, total = n_words + words, n_features + len(found), total + int(gains[found].sum())
                rows.append((n_words, n_features, total // n_features if n_features else 0))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.record_batch([batch["doc_id"], *map(pa.array, columns)], names=["doc_id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """A thousandfold Gumbel variable for each document, fixed by its id and the seed, rounded down."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def highest(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """Adds ``rank``, from 1 on, to the ``percent`` hundredths of the eligible rows with the highest scores; it is null elsewhere.

    Rows are sorted over all tasks, and only the sizes of the sorted parts come together.
    """
    local = reliable(scored.withColumn("eligible", eligible).orderBy(F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id"))
                     .withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()), "sorted-scores")
    place = F.col("place") - F.shiftleft(F.col("part").cast("long"), 33)
    sizes = local.groupBy("part").agg(F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    drawn = (local.where("eligible").count() * percent) // 100
    rank = F.col("before") + place + 1
    return local.join(F.broadcast(offsets), "part").select(*scored.columns, F.when(rank <= drawn, rank).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draws ``percent`` hundredths of the documents with at least ``least_words`` words, the likelier the more they look like ``target``.

    Returns for every row doc_id, n_features, weight, score (weight and noise) and rank (1 for the
    highest score, null if not drawn).  Equal scores go by the smaller doc_id, rows without one
    last.  A null text has no words.  Rows with the same doc_id get the same noise and are drawn
    one by one.  Only doc_id and text of ``docs`` and text of ``target`` are read.  If ``target``
    is empty, weights compare the corpus with an even spread over all buckets.
    """
    slim, wanted = id_and_text(docs), target.select(F.col("text").cast("string"))
    vocabulary = docs.sparkSession.sparkContext.broadcast(frequent_features(slim, buckets))
    gains = bucket_gains(bucket_totals(slim, vocabulary), bucket_totals(wanted, vocabulary))
    weights = document_weights(slim, vocabulary, gains)
    scored = reliable(weights.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "document-weights")
    return highest(scored, F.col("n_words") >= least_words, percent).drop("n_words")
