"""Token counts of whole texts without moving a single word between machines.

Counting needs only each word's number of tokens.  One table holds the lengths of the
corpus's frequent words and is broadcast; every other word is encoded where it is met and
remembered by that worker.  No shuffle of words takes place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicbayes.llm.subwords import PieceEncoder, read_tokenizer
from topicbayes.llm.texts import blocks, id_and_text

#: Words a task reports as its most frequent, and words in the broadcast table.  They bound memory, not results.
REPORTED, FREQUENT = 2_000, 50_000
#: Words a task counts, or a worker remembers, before it lets go of the rarer ones.
HELD = 500_000


def frequent_words(docs: DataFrame) -> list[str]:
    """The corpus's most frequent words, from the most frequent ones of every task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for _, _, data in blocks(batch["text"]):
                seen.update(data.tobytes().split())
                if len(seen) > HELD:
                    seen = Counter(dict(seen.most_common(HELD // 4)))
        top = [(w, n) for w, n in seen.most_common(REPORTED) if len(w) <= 64]
        words = pa.array([w.decode("utf-8", "replace") for w, _ in top], pa.string())
        yield pa.record_batch([words, pa.array([n for _, n in top], pa.int64())], names=["word", "n"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    top = found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT)
    return [row["word"] for row in top.collect()]


class WordLengths:
    """Number of tokens of each word: the broadcast table first, then what this worker has met."""

    _workers: dict[int, WordLengths] = {}

    def __init__(self, tokenizer: PieceEncoder, frequent: dict[bytes, int]):
        self.tokenizer, self.known, self.frequent = tokenizer, dict(frequent), frequent

    @classmethod
    def of(cls, source, frequent) -> WordLengths:
        key = hash((source.value, len(frequent.value), next(iter(frequent.value), b"")))
        if key not in cls._workers:
            cls._workers = {key: cls(PieceEncoder.of(source), frequent.value)}
        return cls._workers[key]

    def count(self, texts: list[bytes]) -> list[int]:
        words = [text.split() for text in texts]
        met = set().union(*words)
        fresh = [word for word in met if word not in self.known]
        if len(self.known) + len(fresh) > HELD:
            self.known = dict(self.frequent)
            fresh = [word for word in met if word not in self.known]
        self.known.update(word_lengths(self.tokenizer, fresh))
        get = self.known.__getitem__
        return [sum(map(get, found)) for found in words]


def word_lengths(encoder: PieceEncoder, words: list[bytes]) -> dict[bytes, int]:
    encoded = encoder.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
    return {word: len(item.ids) for word, item in zip(words, encoded, strict=True)}


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Adds n_bytes (UTF-8) and n_tokens to each document's doc_id.

    For tokenizers that drop white space, so that a text's count is the sum over its words.  A
    null text is empty and has no tokens.  Rows come out one for one, repeated ones included.
    """
    spark = docs.sparkSession
    source = read_tokenizer(spark, tokenizer_path)
    words = [word.encode() for word in frequent_words(docs)]
    frequent = spark.sparkContext.broadcast(word_lengths(PieceEncoder(source.value), words))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = WordLengths.of(source, frequent)
        for batch in batches:
            for row, offsets, data in blocks(batch["text"]):
                raw = data.tobytes()
                texts = [raw[a:b] for a, b in zip(offsets, offsets[1:], strict=False)]
                yield pa.record_batch(
                    [batch["doc_id"].slice(row, len(texts)), pa.array([len(t) for t in texts], pa.int64()), pa.array(lengths.count(texts), pa.int64())],
                    names=["doc_id", "n_bytes", "n_tokens"],
                )

    slim = id_and_text(docs)
    return slim.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
