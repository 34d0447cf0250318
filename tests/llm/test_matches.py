"""Benchmark texts, repeated passages, near duplicates and fingerprints, compared with plain Python."""

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import words
from topicbayes.llm import components, contamination, fingerprints, near_duplicates, repeats, texts


def test_benchmark_windows_match_plain_python(spark, docs):
    a, b = words(1, 40), words(2, 5)
    items = spark.createDataFrame([("a", " ".join(a)), ("b", "-".join(b)), ("c", "the"), ("n", None), ("e", " .!"), ("a", " ".join(a))], "item_id string, text string")
    rows = [
        (1, " ".join(words(3, 30) + a[5:25] + words(4, 30))), (2, " ".join(a[:12] + ["x"] + a[12:24])), (3, "; ".join(b).upper()), (4, "The end"),
        (5, None), (6, ""), (7, " ".join(a[3:17] + words(5, 2000) + a[3:17])), (7, " ".join(a[3:17] + words(5, 2000) + a[3:17])), (None, "the"), (8, " ".join(b[:4])),
    ]
    found = contamination.find_contamination(docs(*rows).withColumn("items", F.lit("clash")), items).collect()
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in found}
    assert len(found) == len(rows)
    assert got == {
        1: (80, 20, ["a"], True), 2: (25, 0, [], False), 3: (5, 5, ["b"], True), 4: (2, 1, ["c"], True), 5: (0, 0, [], False), 6: (0, 0, [], False),
        7: (2028, 28, ["a"], False), None: (1, 0, [], False), 8: (4, 0, [], False),
    }
    assert contamination.find_contamination(docs(), items).count() == 0
    assert {r["n_hit"] for r in contamination.find_contamination(docs(*rows), items.limit(0)).collect()} == {0}


def test_words_do_not_depend_on_the_parts_they_are_read_in(monkeypatch):
    pieces = [" ".join(words(k, 30)) for k in range(9)] + ["", "x" * 500, "é, ü", " ", ""]
    data = np.frombuffer("".join(pieces).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(p.encode()) for p in pieces)])
    whole = texts.WordHasher(contamination.SEPARATORS).words(offsets, data)
    monkeypatch.setattr(texts, "PART_BYTES", 40)
    parts = texts.WordHasher(contamination.SEPARATORS).words(offsets, data)
    assert all((a == b).all() for a, b in zip(whole, parts, strict=True)) and np.diff(whole[1]).tolist() == [30] * 9 + [0, 1, 2, 0, 0]


def test_one_changed_word_leaves_a_near_match(spark, docs):
    item, other = words(1, 13), words(2, 30)
    items = spark.createDataFrame([("a", " ".join(item)), ("b", " ".join(other)), ("two", "common words")], "item_id string, text string")
    rows = [(k, " ".join(words(5 + k, 20) + item[:k] + ["changed"] + item[k + 1 :] + words(40 + k, 20))) for k in range(13)]
    rows += [(20, " ".join(item)), (21, " ".join(item[:4] + words(9, 9))), (22, " ".join(other[:6] + ["x"] + other[7:20])), (23, "common sense and other words")]
    found = {r["doc_id"]: (r["n_hit"], r["items"], r["near_items"]) for r in contamination.find_contamination(docs(*rows), items).collect()}
    assert found == {k: (0, [], ["a"]) for k in range(13)} | {20: (13, ["a"], []), 21: (0, [], []), 22: (13, ["b"], []), 23: (0, [], [])}


def test_repeated_passages_survive_shifts(docs):
    passage = " ".join(words(9, 80))
    rows = [(1, " ".join(words(1, 50)) + passage), (2, "é" + passage + " ".join(words(2, 90))), (3, " ".join(words(3, 200))), (4, None), (5, ""), (None, passage), (6, "ab" * 4000)]
    found = repeats.find_repeats(docs(*rows)).collect()
    ours = [r for r in found if r["doc_id"] != 6]
    assert [(r["doc_id"], r["first_doc_id"]) for r in ours] == [(2, 1)]
    texts = dict(rows)
    row = ours[0]
    assert texts[2][row["start"] : row["end"]] in passage and row["end"] - row["start"] > len(passage) * 0.6
    cleaned = {r["doc_id"]: r["text"] for r in repeats.remove_repeats(docs(*rows)).collect()}
    assert cleaned[2] == texts[2][: row["start"]] + texts[2][row["end"] :]
    assert all(cleaned[k] == texts[k] for k in (1, 3, 4, 5, None)) and repeats.find_repeats(docs()).count() == 0


def test_repeated_passages_are_found_in_full_length(docs):
    pick = random.Random(8)
    prose = lambda n: "".join(pick.choice("abcdé fgh€") for _ in range(n))
    passages, line = [prose(n) for n in (100, 101, 120, 180, 275, 314, 900)], prose(40)
    rows = [(k, prose(pick.randrange(150)) + "".join(p + line + prose(pick.randrange(90)) for p in pick.sample(passages, 3))) for k in range(60)]
    rows += [(60, rows[7][1]), (61, rows[7][1] + "x"), (62, "ab" * 300), (63, prose(99)), (64, passages[0])]
    seen, expected = {}, {}
    for i, text in rows:
        for s in range(len(text) - 99):
            first = seen.setdefault(text[s : s + 100], (i, s))
            if first[0] != i or s - first[1] >= 100:
                expected.setdefault(i, set()).update(range(s, s + 100))
    texts, got = dict(rows), {}
    for r in repeats.find_repeats(docs(*rows)).collect():
        got.setdefault(r["doc_id"], set()).update(range(r["start"], r["end"]))
        assert texts[r["doc_id"]][r["start"] :][:100] == texts[r["first_doc_id"]][r["first_start"] :][:100]
        assert (r["first_doc_id"], r["first_start"]) < (r["doc_id"], r["start"])
    # Text 62 repeats itself at every second character, so where its copies begin is a matter of definition.
    assert all(places <= expected.get(i, set()) for i, places in got.items() if i != 62)
    found, wanted = (sum(len(places) for i, places in spans.items() if i != 62) for spans in (got, expected))
    assert found >= 0.95 * wanted, found / wanted
    # Passages of over 250 characters are found whole, but for what the neighbouring texts share by chance.
    for i, text in rows[:60]:
        for passage in passages[4:]:
            at = text.find(passage)
            if at >= 0 and set(range(at, at + len(passage))) <= expected.get(i, set()):
                assert set(range(at, at + len(passage))) <= got[i]
    cleaned = {r["doc_id"]: r["text"] for r in repeats.remove_repeats(docs(*rows)).collect()}
    assert cleaned == {i: "".join(c for k, c in enumerate(t) if k not in got.get(i, ())) for i, t in rows}


def shingle_set(text, n):
    found = re.findall(r"[^ \t-\r]+", (text or "").lower())
    return {tuple(found[k : k + n]) for k in range(max(1, len(found) - n + 1))} if found else set()


def test_near_duplicate_groups_match_all_pairs(docs):
    pick, rows = random.Random(4), [(500, None), (501, ""), (502, "one two"), (503, "ONE  two"), (504, "one two three"), (None, "lost"), (None, "lost")]
    for group in range(12):
        base = words(group, 90)
        for copy in range(14):
            text = list(base)
            for _ in range(pick.randint(0, 6)):
                text[pick.randrange(90)] = f"edit{pick.randrange(10**6)}"
            rows.append((group * 14 + copy, " ".join(text)))
    sets = {i: shingle_set(t, 3) for i, t in rows if i is not None}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if c == high else c for i, c in group.items()}
    found = near_duplicates.near_duplicates(docs(*rows), words=3, percent=85).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found if r["doc_id"] is not None} == {i: (len(sets[i]), group[i]) for i in sets}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)
    assert near_duplicates.near_duplicates(docs()).count() == 0


def test_pruning_keeps_similar_pairs():
    needed = near_duplicates.least_matches(0.85, 1e-5)
    pick = np.random.default_rng(1)
    left = pick.integers(0, 2**32, (4000, near_duplicates.HASHES), dtype=np.uint32)
    alike = np.where(pick.random(left.shape) < 0.85, left, 0)
    unlike = np.where(pick.random(left.shape) < 0.5, left, 0)
    assert len(near_duplicates.prune(left, alike, needed)) >= 3999 and len(near_duplicates.prune(left, unlike, needed)) == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (3, 2), (2, 3)]
    found = {tuple(r) for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(k, 10) for k in range(10, 41)} | {(k, 100) for k in range(100, 130)} | {(2, 2), (3, 2)}


def test_fingerprints_see_shared_passages(spark):
    a, b = " ".join(words(1, 400)), " ".join(words(2, 400))
    rows = [(0, a, a), (1, a, "xy" + a), (2, a, a[:1800] + b[:600]), (3, a, b), (4, "", ""), (5, None, ""), (6, "a", "b"), (7, "z" * 100_000, "z" * 100_000)]
    table = spark.createDataFrame(rows, "k int, left string, right string")
    printed = table.select("k", fingerprints.fingerprint(F.col("left")).alias("l"), fingerprints.fingerprint(F.col("right")).alias("r"))
    found = {r["k"]: r for r in printed.withColumn("near", fingerprints.likeness(F.col("l"), F.col("r"))).collect()}
    near = {k: r["near"] for k, r in found.items()}
    assert near[0] == near[4] == near[5] == near[7] == 1 and near[1] > 0.9 and 0.4 < near[2] < 0.85 and near[3] < 0.1 and near[6] < 0.1
    alone = spark.createDataFrame([(a,)], "t string").select(fingerprints.fingerprint(F.col("t"))).first()[0]
    assert alone == found[0]["l"] == found[1]["l"]
