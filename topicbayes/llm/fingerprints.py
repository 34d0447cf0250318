"""Document fingerprints by locally consistent parsing.

A text is cut into phrases of a few characters, the phrases into longer phrases, and so on.
Deterministic coin tossing turns neighbouring symbols into labels from a tiny alphabet, and a
phrase starts at each local minimum of the labels, so where a phrase starts depends only on the
few symbols around it.  Phrases are named by what they hold.  Equal passages therefore give equal
names inside, wherever they stand, and a sketch of a text's phrase names is its fingerprint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from topicbayes.llm.texts import MULTIPLIER, blocks, mix, salts

#: Levels of phrases; each phrase holds about three of the level below.  Names of the lowest are too common to count.
LEVELS, LOWEST = 8, 2
#: Numbers in a fingerprint; its likeness has a standard error of at most 0.5 / sqrt(SLOTS).
SLOTS = 128
_FACTORS = (salts(SLOTS, seed=5) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_ROWS = 1 << 15


def toss(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each symbol's lowest bit that differs from the symbol before: twice its position, plus the bit."""
    before = np.empty_like(labels)
    before[1:] = labels[:-1]
    before[first] = ~labels[first]
    differ = labels ^ before
    place = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
    return 2 * place + (labels >> place & np.uint64(1))


def next_level(names: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups the phrases of non-empty texts, text k's from ``at[k]`` on, into phrases of the next level."""
    starts = np.ones(len(names), bool)
    starts[1:] = names[1:] != names[:-1]
    starts[at[:-1]] = True
    runs = np.flatnonzero(starts)
    lengths = np.diff(np.append(runs, len(names))).astype(np.uint64)
    symbols = mix(names[runs] + lengths * np.uint64(MULTIPLIER))
    at = np.searchsorted(runs, at)
    labels = symbols
    for _ in range(3):
        labels = toss(labels, at[:-1])
    edge = np.zeros(len(symbols), bool)
    edge[1:-1] = (labels[1:-1] < labels[:-2]) & (labels[1:-1] <= labels[2:])
    edge[at[1:] - 1] = False
    edge[at[:-1]] = True
    begins = np.flatnonzero(edge)
    place = np.arange(len(symbols)) - np.repeat(begins, np.diff(np.append(begins, len(symbols))))
    powers = np.cumprod(np.full(place.max() + 1, MULTIPLIER, np.uint64))
    return mix(np.add.reduceat(symbols * powers[place], begins)), np.searchsorted(begins, at)


def sketches(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """One row of SLOTS bytes per text: for each of as many hash functions, the smallest hash of its phrase names."""
    out = np.full((len(offsets) - 1, SLOTS), 255, np.uint8)
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
    filled = np.flatnonzero(np.diff(chars))
    if not len(filled):
        return out
    names = mix(np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32))
    at = np.append(chars[filled], len(names))
    smallest = np.full((len(filled), SLOTS), 0xFFFFFFFF, np.uint32)
    for level in range(1, LEVELS + 1):
        names, at = next_level(names, at)
        if level < LOWEST:
            continue
        counts = np.diff(at)
        used = np.flatnonzero((counts > 1) | (level == LOWEST))
        if not len(used):
            break
        short = (names >> np.uint64(32)).astype(np.uint32)
        text = np.repeat(np.arange(len(filled)), counts)
        kept = np.isin(np.arange(len(filled)), used)[text]
        text, short = text[kept], short[kept]
        for a in range(0, len(short), _ROWS):
            part = text[a : a + _ROWS]
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            least = np.minimum.reduceat(short[a : a + _ROWS, None] * _FACTORS, first, axis=0)
            smallest[part[first]] = np.minimum(smallest[part[first]], least)
    out[filled] = (smallest * np.uint32(0x85EBCA6B) >> np.uint32(24)).astype(np.uint8)
    return out


def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([row.tobytes().hex() for _, offsets, data in blocks(texts, 1 << 19) for row in sketches(offsets, data)], pa.string())


def _shared(left: pa.Array, right: pa.Array) -> pa.Array:
    a, b = (np.frombuffer("".join(x.to_pylist()).encode(), np.uint16).reshape(-1, SLOTS) for x in (left, right))
    return pa.array((a == b).mean(1))


def fingerprint(text: Column) -> Column:
    """The fingerprint of each whole text, 256 hexadecimal digits; a null text counts as an empty one."""
    return F.arrow_udf(_fingerprints, "string")(F.coalesce(text.cast("string"), F.lit("")))


def likeness(left: Column, right: Column) -> Column:
    """The estimated share of phrases that two fingerprinted texts have in common, from 0 to 1."""
    return F.arrow_udf(_shared, "double")(left, right)
