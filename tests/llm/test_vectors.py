"""Codes for vectors, compared with a plain statement of Lloyd's rounds."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from topicbayes.llm import jobs, vector_codes


def plain_python(rows, parts=8, entries=16, rounds=6):
    """(vec_id, vector, label) -> (vec_id, code, error, label_error) rows and the codebooks as nested lists."""
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    width = len(kept[0][1]) // parts
    cut = np.array([v for _, v, _ in kept], np.int64).reshape(len(kept), parts, width)
    books = [[cut[k, p] for k in range(min(entries, len(kept)))] for p in range(parts)]

    def nearest():
        distance = np.array([[((cut[:, p] - e) ** 2).sum(1) for e in books[p]] for p in range(parts)])
        return distance.argmin(1), distance.min(1)

    for _ in range(rounds):
        chosen, _ = nearest()
        for p in range(parts):
            for e in range(len(books[p])):
                own = cut[chosen[p] == e, p]
                if len(own):
                    books[p][e] = own.sum(0) // len(own)
    chosen, distance = nearest()
    errors, per_label = distance.sum(0).tolist(), Counter()
    for (_, _, label), error in zip(kept, errors, strict=True):
        per_label[label] += error
    found = [(i, bytes(chosen[:, k].tolist()).hex(), errors[k], per_label[label]) for k, (i, _, label) in enumerate(kept)]
    return found, [[e.tolist() for e in book] for book in books]


def test_a_tree_assigns_like_all_comparisons():
    pick = np.random.default_rng(3)
    for n, k, spread in [(1, 1, 5), (7, 3, 2), (500, 16, 3), (1000, 16, 4000), (1000, 5, 1)]:
        centres = pick.integers(-9000, 9000, (6, 4))
        points = centres[pick.integers(0, 6, n)] + pick.integers(-spread, spread + 1, (n, 4))
        entries = points[pick.integers(0, n, k)]
        tree = vector_codes.Tree.over(points, vector_codes.LEAF)
        nearest, sums, counts = vector_codes.assign(tree, vector_codes.entry_tree(entries))
        expected = ((points[:, None] - entries) ** 2).sum(2).argmin(1)
        assert (nearest == expected[tree.order]).all()
        assert all((sums[e] == points[expected == e].sum(0)).all() and counts[e] == (expected == e).sum() for e in range(k))


def test_codes_match_plain_python(spark):
    pick = random.Random(6)
    rows = [(k * 3 % 1301, [pick.gauss(k % 5, 0.2) for _ in range(16)], k % 4 or None) for k in range(1301)]
    rows += [(2000 + k, [1.5] * 16, 9) for k in range(400)] + [(-1, None, 1), (-2, [None] + [0.0] * 15, 1), (-3, [math.nan] * 16, 1), (-4, [math.inf] * 16, None)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, code string")
    expected, books = plain_python(rows)
    codebooks = vector_codes.learn_codebooks(table)
    assert codebooks.tolist() == books
    found = vector_codes.add_label_error(vector_codes.encode(table.repartition(5), codebooks)).collect()
    assert sorted((r["vec_id"], r["code"].hex(), r["error"], r["label_error"]) for r in found) == expected
    # Odd rows made up for the test: too few vectors, equal rows, one of another length, no id, a huge component.
    few = spark.createDataFrame([(1, [0.0] * 8, 1), (1, [0.0] * 8, 1), (2, [1.0], 1), (None, [1e30] * 8, None)], "vec_id long, embedding array<double>, label int")
    found = vector_codes.encode(few, vector_codes.learn_codebooks(few)).collect()
    assert sorted((r["vec_id"] or 0, r["code"].hex(), r["error"]) for r in found) == [(0, "02" * 8, 0), (1, "00" * 8, 0), (1, "00" * 8, 0)]
    assert vector_codes.encode(few.limit(0), vector_codes.learn_codebooks(few.limit(0))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embedding_job_matches_plain_python_on_whole_tables(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    rows = spark.read.parquet(os.path.join(tables, "embeddings.parquet")).select("vec_id", "embedding", "label").collect()
    expected, books = plain_python([tuple(r) for r in rows])
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = jobs.compress_embeddings(spark, tables)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect())) == [(*r, digest) for r in expected]
