"""Whole columns of text as numpy arrays, for functions that run inside Arrow tasks.

A text column arrives as one UTF-8 buffer with row offsets.  The helpers here cut that
buffer into blocks of whole texts, and find and hash the words of a block with array
operations, so no text is ever handled character by character in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes and texts of a block.  Array operations take some fifty times a block's bytes.
BLOCK_BYTES, BLOCK_ROWS = 1 << 18, 1 << 10
#: Bytes of a block whose words are hashed together.
PART_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15
#: Rows that Spark reads, or hands to a Python function, at a time, and the settings that say so.
BATCH_ROWS, BATCH_SETTINGS = 1 << 10, ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize")


def bound_batches(spark: SparkSession) -> None:
    """Has Spark read and pass whole texts in small batches, unless the session sets a batch size itself.

    An executor holds each batch several times over outside its heap, and Spark's own 4,096 to
    10,000 rows are tens of megabytes of text.
    """
    for setting in BATCH_SETTINGS:
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, BATCH_ROWS)


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that functions over whole texts read, to be passed in small batches."""
    bound_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that close inputs give unrelated outputs."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def salts(n: int, seed: int = 1) -> np.ndarray:
    """``n`` fixed pseudo-random unsigned 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(MULTIPLIER) + np.uint64(seed))


BYTE_CODES = salts(256)


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of at most BLOCK_ROWS whole texts of about ``size`` bytes: first row, offsets from 0, UTF-8 bytes.

    A null text is an empty one.  A text longer than ``size`` makes a block of its own.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        end = min(end, row + BLOCK_ROWS)
        yield row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end
    pa.default_memory_pool().release_unused()


class WordHasher:
    """Finds the words of a block of texts and gives each a 64-bit hash.

    ``separators`` are the byte values that end a word; A to Z count as a to z.  The hash
    is a polynomial over the word's bytes, taken from running sums of the whole block.
    """

    def __init__(self, separators: bytes):
        codes = BYTE_CODES.copy()
        codes[65:91] = codes[97:123]
        self.codes = codes
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            inverse = pow(MULTIPLIER, -1, 1 << 64)
            self.powers = np.cumprod(np.full(n, MULTIPLIER, np.uint64))
            self.inverses = np.cumprod(np.full(n, inverse, np.uint64))

    def words(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words in order, and for each text where its words begin (one more entry than texts).

        A longer block is read in parts that end between words, so a text of any length takes little
        more memory than the hashes of its words.
        """
        found, at = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0
        while at < len(data):
            end = self._gap_after(data, at + PART_BYTES)
            inner = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, end, "left")] - at
            hashes, starts = self._words_of_part(np.concatenate([[0], inner, [end - at]]).astype(np.int64), data[at:end])
            found.append((hashes, starts + at))
            at = end
        hashes, starts = (np.concatenate(x) for x in zip(*found, strict=True))
        return hashes, np.searchsorted(starts, offsets)

    def _gap_after(self, data: np.ndarray, place: int) -> int:
        """The first place from ``place`` on where no word is cut, or the end."""
        while place < len(data):
            gaps = np.flatnonzero(~self.inside[data[place : place + PART_BYTES]])
            if len(gaps):
                return place + int(gaps[0])
            place += PART_BYTES
        return len(data)

    def _words_of_part(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hashes and the starts of all words."""
        n = len(data)
        self._grow(n)
        inside = self.inside[data]
        cut = np.zeros(n + 1, bool)
        cut[offsets] = True
        after_gap = np.empty(n, bool)
        after_gap[0] = True
        after_gap[1:] = ~inside[:-1]
        before_gap = np.empty(n, bool)
        before_gap[-1] = True
        before_gap[:-1] = ~inside[1:]
        starts = np.flatnonzero(inside & (after_gap | cut[:-1]))
        ends = np.flatnonzero(inside & (before_gap | cut[1:])) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[:n], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverses[starts]), starts


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``n`` words; fewer words make one run, none make an empty set."""
    if not len(words):
        return words
    width = min(n, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = runs * np.uint64(MULTIPLIER) + words[k : len(words) - width + 1 + k]
    return np.unique(mix(runs))
