"""The subpackage's jobs over whole tables, compared with plain Python column by column."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from topicbayes.llm import jobs, near_duplicates


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def rows_of(spark, tables, name, *columns):
    return [tuple(r) for r in spark.read.parquet(os.path.join(tables, f"{name}.parquet")).select(*columns).collect()]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_packed_pieces(spark, tables, tokenizer):
    whole = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    texts = rows_of(spark, tables, "documents", "doc_id", "text")
    ids = {i: e.ids + [2] for (i, _), e in zip(texts, whole.encode_batch([t or "" for _, t in texts], add_special_tokens=False), strict=True)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.pack_documents(spark, tables).collect():
        own = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(own, "<u4").tobytes()) and 0 < len(own) == r["length"]
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, own in ids.items():
        found = sorted(pieces[i])
        assert [p for p, _, _ in found] == list(range(len(found))) and sum(n for _, _, n in found) == len(own)
        assert all(n == 1024 for _, _, n in found[1:]) and (len(found) == 1 or len(own) > 1024)
    for placed in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(placed)]).tolist()]
        assert [at for at, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 1024
    assert len(sequences) <= 1.01 * sum(map(len, ids.values())) / 1024 + 1


def test_token_counts(spark, tables, tokenizer):
    whole = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    texts = rows_of(spark, tables, "documents", "doc_id", "text")
    counts = [len(e.ids) for e in whole.encode_batch([t or "" for _, t in texts], add_special_tokens=False)]
    expected = [(i, len((t or "").encode()), n, n > 2048) for (i, t), n in zip(texts, counts, strict=True)]
    found = jobs.count_document_tokens(spark, tables).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_benchmark_texts(spark, tables):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    windows = defaultdict(set)
    for item, text in rows_of(spark, tables, "benchmark", "item_id", "text"):
        own = words(text)
        for k in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[k : k + 13])].add(str(item))
    expected = {}
    for i, text in rows_of(spark, tables, "documents", "doc_id", "text"):
        own, hit, items = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(own) - n + 1):
                if (found := windows.get(tuple(own[k : k + n]))):
                    items |= found
                    hit.update(range(k, k + n))
        expected[i] = (len(own), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(own))
    found = jobs.find_benchmark_texts(spark, tables).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 3])
def test_near_duplicate_groups(spark, tables, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    holders, sizes, group = defaultdict(list), {}, {}
    for i, text in sorted(rows_of(spark, tables, "documents", "doc_id", "text")):
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        shingles = {tuple(own[k : k + 3]) for k in range(max(1, len(own) - 2))} if own else set()
        shared = Counter(j for s in shingles for j in holders[s])
        sizes[i], group[i] = len(shingles), i
        for j, both in shared.items():
            if 100 * both >= 85 * (len(shingles) + sizes[j] - both) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
        for s in shingles:
            holders[s].append(i)
    found = jobs.group_near_duplicates(spark, tables).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(map(tuple, found)) == sorted((i, sizes[i], group[i], group[i] == i) for i in sizes)


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data(spark, tables):
    expected = {}
    for i, text in rows_of(spark, tables, "documents", "doc_id", "text"):
        spans = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, fits)) in enumerate(PERSONAL.items()) for m in re.finditer(pattern, text or "") if fits(m[0])]
        counts = Counter(kind for *_, kind in spans)
        expected[i] = (*[counts[kind] for kind in PERSONAL], sha256(",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))))
    found = jobs.find_personal_data(spark, tables).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in found} == expected and len(found) == len(expected)
    assert all(r["spans"].count(",") + bool(r["spans"]) >= sum(tuple(r)[1:5]) for r in found)


def test_languages(spark, tables):
    known = {i: (t, lang) for i, t, lang in rows_of(spark, tables, "documents", "doc_id", "text", "lang")}
    found = jobs.identify_languages(spark, tables).collect()
    assert len(found) == len(known)
    for r in found:
        text, _ = known[r["doc_id"]]
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in text or ""))
    judged = [r["lang_pred"] == known[r["doc_id"]][1] for r in found if r["held_out"] and r["lang_pred"] != "und" and known[r["doc_id"]][1]]
    assert sum(judged) >= 0.97 * len(judged) > 0


def test_page_urls(spark, tables):
    expected = {}
    for i, url in rows_of(spark, tables, "pages", "page_id", "url"):
        host, path = re.match(r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2], re.S).groups()
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
        path = path if path.startswith("/") else ""
        fitting = [r for r in jobs.URL_RULES if (host == r.partition("/")[0] or host.endswith("." + r.partition("/")[0])) and path.startswith("/" + r.partition("/")[2])]
        expected[i] = (host, path, max(fitting, key=len, default=None))
    found = jobs.judge_page_urls(spark, tables).collect()
    assert len(found) == len(expected)
    for r in found:
        assert (r["host"], r["path"], r["rule"]) == expected[r["page_id"]]
        assert r["verdict"] == jobs.URL_RULES[r["rule"]] if r["rule"] else r["verdict"] in ("allow", "block")
