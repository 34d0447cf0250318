"""Drawing documents that resemble a target collection, compared with plain Python."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest

from tests.llm.conftest import words
from topicbayes.llm import jobs, resampling


def plain_python(docs, target, percent=25, least_words=20, buckets=10_000, seed=7):
    """(doc_id, text) rows and target texts -> (doc_id, n_features, weight, score, rank) rows."""

    def features(text):
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
        return found, [zlib.crc32(f.encode()) % buckets for f in found + [" ".join(p) for p in zip(found, found[1:])]]

    of_docs = [(i, *features(t)) for i, t in docs]
    s, t = Counter(b for _, _, f in of_docs for b in f), Counter(b for text in target for b in features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    scored = []
    for i, found, f in of_docs:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        scored.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(found) >= least_words))
    order = sorted((r for r in scored if r[4]), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {id(r): k + 1 for k, r in enumerate(order[: percent * len(order) // 100])}
    return sorted([(*r[:4], ranks.get(id(r))) for r in scored], key=repr)


def test_drawn_documents_match_plain_python(spark, docs, monkeypatch):
    # A small vocabulary and small pieces, so that both tiers and the seams between pieces take part.
    monkeypatch.setattr(resampling, "PIECE_BYTES", 50)
    rows = [(k, " ".join(words(k % 7, 15 + k))) for k in range(40)] + [(50, None), (51, ""), (52, "?!"), (53, "One"), (54, "Ünï-Cödé 9a_b İ" * 9), (None, "no id " * 20)]
    rows += [(3, rows[3][1]), (60, "common pair " * 4000)]
    target = [" ".join(words(2, 60)), None, "", "common"]
    table = docs(*rows).withColumnRenamed("source", "weight")
    wanted = spark.createDataFrame([(k, t) for k, t in enumerate(target)], "item_id long, text string")
    found = resampling.resample(table, wanted, percent=40).collect()
    assert sorted(map(tuple, found), key=repr) == plain_python(rows, target, percent=40)
    assert resampling.resample(docs(), wanted).count() == 0
    assert sorted(map(tuple, resampling.resample(table, wanted.limit(0)).collect()), key=repr) == plain_python(rows, [])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resampling_job_matches_plain_python_on_whole_tables(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(os.path.join(tables, f"{name}.parquet")).select(*columns).collect()]
    expected = plain_python(read("documents", "doc_id", "text"), [t for (t,) in read("benchmark", "text")])
    found = jobs.draw_benchmark_like_documents(spark, tables)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=repr) == expected
