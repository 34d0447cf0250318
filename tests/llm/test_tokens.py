"""Packing and token counts, compared with encoding whole texts."""

import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from topicbayes.llm import packing, subwords, token_counts
from topicbayes.llm.subwords import PieceEncoder

# Fragments made up to hit every rule that cuts texts.
FRAGMENTS = ["a", "é", "foo", "'s", "'", " ", "  ", "\n", "\n\n", "\t", ",", "...", "…", "_", "12", "²", "中文", "\xa0", "\u2003", "\x1c", "\x85", "🙂", "e\u0301", "<|endoftext|>", "don't", "\r\n", "|", "\u200b", "\\"]


def odd_texts(n):
    pick = random.Random(5)
    return ["".join(pick.choice(FRAGMENTS) for _ in range(pick.randint(0, 30))) for _ in range(n)]


def test_pieces_give_the_ids_of_the_whole_text(tokenizer, monkeypatch):
    path = tokenizer("byte_bpe_50k.json")
    encoder, whole = PieceEncoder(open(path, "rb").read()), Tokenizer.from_file(path)
    texts = odd_texts(4000)
    expected = [np.array(e.ids, "<u4").tobytes() for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert encoder.ids(texts) == expected
    assert encoder.ids(texts[:50]) == expected[:50]
    monkeypatch.setattr(subwords, "CACHED_PIECES", 30)
    small = PieceEncoder(open(path, "rb").read())
    assert [small.ids([text])[0] for text in texts[:500]] == expected[:500] and len(small.known) + len(small.earlier) < 150


def test_fullest_combination_matches_brute_force():
    pick = random.Random(2)
    for _ in range(60):
        lengths = sorted((pick.randint(1, 30) for _ in range(8)), reverse=True)
        available = [(n, lengths.count(n)) for n in sorted(set(lengths), reverse=True)]
        rest = lengths[1:]
        best = max(t for k in range(128) if (t := lengths[0] + sum(n for b, n in enumerate(rest) if k >> b & 1)) <= 40)
        chosen = packing.fullest(available, 40)
        assert sum(n * times for n, times in chosen) == best
        assert all(times <= dict(available)[n] for n, times in chosen) and chosen[0][0] == lengths[0]


def test_documents_are_packed_whole_and_without_gaps(docs, tokenizer):
    path = tokenizer("byte_bpe_50k.json")
    rows = [(k, " ".join(["word"] * (k * 7 % 40))) for k in range(60)] + [(90, None), (91, ""), (92, "long text " * 200), (None, "no id"), (5, "again"), (5, "again")]
    table = docs(*rows).withColumn("length", F.lit("clash"))
    packed = packing.pack_documents(table, path, end_id=2, capacity=64).toPandas()
    whole = Tokenizer.from_file(path)
    assert packed["length"].sum() == sum(len(whole.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in rows)
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert (sequence["length"].cumsum() - sequence["length"] == sequence["offset"]).all() and sequence["length"].sum() <= 64
    assert packed["sequence_id"].nunique() <= packed["length"].sum() / 64 + 2
    pieces = packed[packed["doc_id"] == 92].sort_values("piece")
    ids = whole.encode("long text " * 200, add_special_tokens=False).ids + [2]
    assert b"".join(map(bytes, pieces["ids"])) == np.array(ids, "<u4").tobytes()
    assert (pieces["length"].iloc[1:] == 64).all() and pieces["start"].tolist() == [0, *pieces["length"].cumsum()[:-1]]
    assert packing.pack_documents(docs(), path).count() == 0


def test_token_counts_match_whole_texts(docs, tokenizer):
    path = tokenizer("word_bpe_49k.json")
    rows = [*enumerate(odd_texts(500)), (900, None), (901, "Wörter " * 3000), (902, "x" * 5000), (902, "x" * 5000)]
    whole = Tokenizer.from_file(path)
    expected = sorted((i, len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)
    assert sorted(map(tuple, token_counts.count_tokens(docs(*rows), path).collect())) == expected
    assert token_counts.count_tokens(docs(), path).count() == 0
