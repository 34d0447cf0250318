"""Language identification by held-out accuracy, and web address rules."""

import random

from pyspark.sql import functions as F

from topicbayes.llm import language, urls

# Syllables made up to look like four languages.
SYLLABLES = {"en": ["th", "ing", "and", "wh"], "de": ["sch", "ung", "ein", "ü"], "fr": ["eau", "é", "ou", "que"], "es": ["ción", "ñ", "ar", "los"]}


def text(lang, pick):
    return " ".join("".join(pick.choice(SYLLABLES[lang]) for _ in range(3)) for _ in range(30))


def test_languages_of_unseen_texts(spark):
    pick = random.Random(1)
    rows = [(k, text(lang, pick), lang) for k, lang in enumerate(list(SYLLABLES) * 40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(table.where("doc_id < 100"), landmarks=24)
    found = table.where("doc_id >= 100").select("lang", language.predicted_language(table, model).alias("p")).collect()
    assert len(found) == 60 and all(row["lang"] == row["p"]["lang_pred"] and 0.5 < row["p"]["score"] <= 1 for row in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "thing " * 50_000)], "doc_id long, text string")
    assert [r["p"]["lang_pred"] for r in odd.orderBy("doc_id").select(language.predicted_language(odd, model).alias("p")).collect()] == ["und", "und", "und", "en"]


def test_without_labels_every_text_is_undetermined(docs):
    table = docs((1, "some text"), (2, None))
    model = language.train(table)
    assert model is None
    assert {r[0]["lang_pred"] for r in table.select(language.predicted_language(table, model)).collect()} == {"und"}


RULES = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}


def test_parts_and_rules(spark):
    cases = [
        ("http://WWW.Example.NET/en/1?q=/x#y", "www.example.net", "/en/1", "example.net/en/"),
        ("http://example.net/english", "example.net", "/english", "net/"),
        ("http://badexample.net/en/1", "badexample.net", "/en/1", "net/"),
        ("http://example.net", "example.net", "", None),
        ("http://a.org?x=/fr/", "a.org", "", None),
        ("x://a.org/fr/://b", "a.org", "/fr/://b", "org/fr/"),
        ("a.net/x", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    table = spark.createDataFrame([(u,) for u, *_ in cases] * 2, "url string").withColumn("host", F.lit("clash"))
    found = urls.judge_urls(table, RULES).collect()
    assert len(found) == 2 * len(cases)
    for row in found:
        assert (row["url"], row["host"], row["path"], row["rule"]) in cases
        assert row["verdict"] == RULES.get(row["rule"], row["verdict"]) and row["verdict"] in ("allow", "block")


def test_addresses_without_rule_follow_what_the_rules_teach(spark):
    rows = [(f"http://s{k}.casino-{k}.net/play/{k}",) for k in range(40)] + [(f"http://s{k}.school.example.net/en/{k}",) for k in range(40)]
    new = [("http://q.casino-99.com/play/7",), ("http://r.school.example.com/en/7",)]
    table = spark.createDataFrame(rows + new, "url string")
    found = {r["url"]: r["verdict"] for r in urls.judge_urls(table, RULES).where("rule IS NULL").collect()}
    assert found == {new[0][0]: "block", new[1][0]: "allow"}
    assert urls.judge_urls(table.limit(0), RULES).count() == 0
