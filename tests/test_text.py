"""Cleaning rules: hand-worked cases and whole-table agreement with plain Python."""

import os

import pytest
from pyspark.sql import functions as F

from tests import brute_force as bf
from topicbayes.functions import text as T
from topicbayes.plans import text_jobs

STAGE1 = ("about", "because", "into")

# Hand-worked cleaning cases: input text and the tokens it must give.
CASES = [
    ("Market   PROFIT", ["market", "profit"]),
    ("&quot;merger&quot; talks", ["merger", "talks"]),
    ("bonds&amp;stocks", ["bondsampstocks"]),
    ("bonds &amp; stocks", ["bonds", "stocks"]),
    ("U.S. import/export", ["importexport"]),
    ("didn't merge", ["didnt", "merge"]),
    ("profit rose 1,250.75 percent", ["profit", "rose", "percent"]),
    ("the oil market", ["market"]),
    ("été café the", ["été", "café"]),
    ('price "surge" [update]', ["price", '"', "surge", '"', "[", "update", "]"]),
    ("About market because", ["market"]),
    ("moved into bonds", ["moved", "bonds"]),
    ("short-term euro--zone", ["short", "term", "euro", "zone"]),
    ("code 1234567890", ["code"]),
    ("alpha b2b99 gamma", ["alpha", "gamma"]),
    ("bank said profit", ["bank", "said", "profit"]),
    ("a 12 !!", []),
    ("alpha\ngamma", ["alpha", "gamma"]),
    (None, []),
]


def test_hand_worked_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "id int, body string")
    got = {
        r["id"]: r["tokens"]
        for r in df.select("id", T.tokenize(T.clean_text("body", STAGE1)).alias("tokens")).collect()
    }
    for i, (_, expected) in enumerate(CASES):
        assert got[i] == expected, CASES[i]
        assert bf.tokens(CASES[i][0], STAGE1) == expected


RULES = [
    ("normalize_text", lambda t: bf.normalize(t)),
    ("strip_entities", bf.strip_entities),
    ("strip_punctuation", bf.strip_punct),
    ("drop_numbers", bf.drop_numbers),
    ("drop_short_words", bf.drop_short),
    ("split_symbols", bf.split_symbols),
    ("split_hyphens", bf.split_hyphens),
    ("drop_digit_words", bf.drop_digit_words),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_rule_matches_plain_python_on_whole_table(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    bodies = {
        r["article_id"]: r["body"]
        for r in spark.read.parquet(os.path.join(tables, "articles.parquet")).collect()
    }
    for name, rule in RULES:
        got = {r["article_id"]: r["text"] for r in getattr(text_jobs, name)(spark, tables).collect()}
        assert set(got) == set(bodies), name
        bad = [a for a, b in bodies.items() if got[a] != rule(b or "")]
        assert not bad, (name, len(bad), bodies[bad[0]][:200] if bodies[bad[0]] else bad[0])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_full_cleaning_and_stopwords_match_plain_python(spark, data_dir, folder):
    from topicbayes.plans.corpus import NewsCorpus

    tables = os.path.join(data_dir, folder)
    stop = NewsCorpus(spark, tables).stop_words
    bodies = {
        r["article_id"]: r["body"]
        for r in spark.read.parquet(os.path.join(tables, "articles.parquet")).collect()
    }
    cleaned = {r["article_id"]: r["text"] for r in text_jobs.clean_documents(spark, tables).collect()}
    assert {a: bf.clean(b, stop.stage1) for a, b in bodies.items()} == cleaned
    removed = {r["article_id"]: r["text"] for r in text_jobs.remove_stopwords(spark, tables).collect()}
    assert {a: bf.remove_stop(b or "", set(stop.stage1)) for a, b in bodies.items()} == removed
    tokens = {r["article_id"]: r["tokens"] for r in text_jobs.tokenize(spark, tables).collect()}
    for toks in tokens.values():
        assert all(t and " " not in t and t == t.lower() for t in toks)


def test_stop_lists_keep_words_after_an_empty_entry(spark, sf001):
    rows = text_jobs.read_stopwords(spark, sf001).collect()
    stage1 = {r["word"] for r in rows if r["stage"] == 1}
    assert "into" in stage1 and "rather" in stage1 and "" not in stage1
    assert all(r["word"] == r["word"].strip().lower() for r in rows)


def test_normalize_is_idempotent(spark):
    df = spark.createDataFrame([("A \t\n B\r\x0b\x0cC  ",)], "t string")
    once = df.select(T.normalize_text(F.col("t")).alias("t"))
    twice = once.select(T.normalize_text(F.col("t")).alias("t"))
    assert once.collect() == twice.collect() == [("a b c ",)]
