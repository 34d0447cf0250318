"""Hashed character n-grams of whole blocks of texts."""

from __future__ import annotations

import numpy as np

from topicbayes.llm.texts import MULTIPLIER


def gram_cells(offsets: np.ndarray, data: np.ndarray, n: int, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``n`` bytes inside a text: the row of the text, and a cell below ``cells`` (a power of two)."""
    if len(data) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    last = len(data) - n + 1
    code = np.full(last, n, np.uint32)
    for k in range(n):
        code = code * np.uint32(MULTIPLIER & 0xFFFFFFFF) + data[k : last + k]
    code = (code ^ code >> np.uint32(15)) * np.uint32(0x85EBCA6B)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = rows[:last] == rows[n - 1 :]
    shift = np.uint32(32 - cells.bit_length() + 1)
    return rows[:last][whole], (code >> shift)[whole].astype(np.int64)


def fold_case(data: np.ndarray) -> np.ndarray:
    """A to Z as a to z."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
