"""Sub-word encoding of whole texts with a cache of pieces that recur.

A tokenizer file of the ``tokenizers`` library is read once on the driver and shipped to
the tasks, so executors need no copy of it.  Texts are cut only where the tokenizer itself
always cuts, so the pieces encoded one by one give exactly the ids of the whole text.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Pieces met before a worker's cache starts anew.  What it held stays until the next start, and what is met again moves on.
#: A piece takes some 160 bytes, and up to twice as many are held.
CACHED_PIECES = 400_000

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTER = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u02af"
#: A run of letters up to a mark or white space, any other run without white space, or white space that
#: belongs to no word.  The first two take the space before them.
PIECE = re.compile(rf" ?[{_LETTER}]++(?=[{_SPACE}!-&(-/:-@\[-`{{-~]|\Z)| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def read_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """A tokenizer file's contents, a few megabytes whatever the corpus, for use inside tasks."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


class PieceEncoder:
    """Encodes texts piece by piece; each distinct piece is encoded once for each worker."""

    _workers: dict[int, PieceEncoder] = {}

    def __init__(self, source: bytes, room: int | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(source.decode())
        self.special = [token["content"] for token in json.loads(source).get("added_tokens", ())]
        self.room = room or CACHED_PIECES
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids

    @classmethod
    def of(cls, source: Broadcast, room: int | None = None) -> PieceEncoder:
        """This worker's encoder for a shipped tokenizer, with a cache of ``room`` pieces that lives as long as the worker."""
        key = hash((source.value, room))
        if key not in cls._workers:
            cls._workers = {key: cls(source.value, room)}
        return cls._workers[key]

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(item.ids, "<u4").tobytes() for item in encoded]

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Each piece's ids.  Words go through the tokenizer as the lines of one text, which it always cuts at line ends."""
        words = [piece for piece in pieces if not piece.isspace()] if len(self.line_end) == 1 else []
        if words:
            ids = np.array(self.tokenizer.encode_batch_fast(["\n".join(words)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.append(np.flatnonzero(ids == self.line_end[0]), len(ids)).tolist()
            if len(ends) == len(words):
                raw, starts = ids.tobytes(), [0, *(end + 1 for end in ends[:-1])]
                found = {word: raw[4 * a : 4 * b] for word, a, b in zip(words, starts, ends, strict=True)}
                rest = [piece for piece in pieces if piece not in found]
                return found | dict(zip(rest, self._encode(rest), strict=True))
        return dict(zip(pieces, self._encode(pieces), strict=True))

    def ids(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers.

        A text that holds a special token's string is encoded whole, since such a string
        changes how the white space around it is cut.
        """
        pieces = [None if any(s in text for s in self.special) else PIECE.findall(text) for text in texts]
        fresh: set[str] = set()
        for found in pieces:
            fresh.update(found or ())
        table, earlier = self.known, self.earlier
        missing = fresh.difference(table)
        table.update((piece, earlier[piece]) for piece in missing if piece in earlier)
        new = [piece for piece in missing if piece not in table]
        if new:
            table.update(self._encode_pieces(new))
        if len(table) > self.room:
            self.known, self.earlier = {}, table
        return [
            self._encode([text])[0] if found is None else b"".join(map(table.__getitem__, found))
            for text, found in zip(texts, pieces, strict=True)
        ]
