"""Model and prediction files: formats, validation, round trips and numbering."""

import math
import os

import pytest
from pyspark.sql import functions as F

from topicbayes.operators import counts, documents
from topicbayes.operators.documents import number_documents
from topicbayes.operators.model import Model
from topicbayes.sources import model_files

CLASSES = ("CCAT", "ECAT", "MCAT", "GCAT")


def _lines(spark, lines):
    return spark.createDataFrame([("part-00000", i + 1, l) for i, l in enumerate(lines)],
                                 "shard string, line_no long, line string")


def test_reader_accepts_odd_words_and_numbers(spark):
    lines = _lines(spark, [
        '",-1.0,-2.0,-3.0,-4.0',
        "#,-Infinity,-1.2E-4, -5 ,+.5",
        ",1,2,3,4",
        " spaced ,1.,2e3,3E+2,-0.0",
        "bad,NaN,1,2,3",
        "inf,Infinity,1,2,3",
        "",
        "few,1,2",
        "text,a,b,c,d",
        "#,9,9,9,9",
    ])
    wide = {r["word"]: [r[f"l_{i}"] for i in range(4)] for r in model_files.read_likelihoods(lines, CLASSES).collect()}
    assert set(wide) == {'"', "#", "", " spaced "}
    assert wide["#"] == [float("-inf"), -1.2e-4, -5.0, 0.5]
    assert wide[" spaced "] == [1.0, 2000.0, 300.0, 0.0]
    reasons = {r["line_no"]: r["reason"] for r in model_files.quarantine_likelihood_lines(lines).collect()}
    assert reasons == {5: "bad_number", 6: "bad_number", 7: "field_count", 8: "field_count", 9: "bad_number",
                       10: "repeated_word"}


def test_priors_use_the_first_line_only(spark):
    lines = spark.createDataFrame([("part-00001", 1, "1,2,3,4"), ("part-00000", 2, "5,6,7,8"),
                                   ("part-00000", 1, "-1.5,-Infinity, -2 ,-3E0")],
                                  "shard string, line_no long, line string")
    assert model_files.read_priors(lines, CLASSES) == (-1.5, float("-inf"), -2.0, -3.0)
    with pytest.raises(ValueError):
        model_files.read_priors(spark.createDataFrame([("a", 1, "1,2,3")], "shard string, line_no long, line string"),
                                CLASSES)


def test_round_trip_and_existing_folder(spark, scratch):
    table = spark.createDataFrame([("profit", math.log(4 / 13), math.log(1 / 12), math.log(2 / 12), math.log(1 / 10)),
                                   ('"', float("-inf"), -1e-300, 1.5e-7, -0.1)],
                                  "word string, l_0 double, l_1 double, l_2 double, l_3 double")
    model = Model(classes=CLASSES, table=table, log_priors=(math.log(2 / 6),) * 3 + (float("-inf"),))
    path = os.path.join(scratch, "likelihoods")
    written = model_files.write_likelihoods(model, path)
    assert {r["word"] for r in written.collect()} == {"profit", '"'}
    back = model_files.read_likelihoods(model_files.read_line_files(spark, path), CLASSES)
    assert sorted(back.collect()) == sorted(table.collect())
    with pytest.raises(Exception):
        model_files.write_likelihoods(model, path)
    priors_path = os.path.join(scratch, "priors")
    line = model_files.write_priors(spark, model.log_priors, priors_path).collect()[0]["line"]
    assert [float(x) if x != "-Infinity" else float("-inf") for x in line.split(",")] == list(model.log_priors)
    assert model_files.read_priors(model_files.read_line_files(spark, priors_path), CLASSES) == model.log_priors


def test_prediction_lines_are_ordered_by_id(spark, scratch):
    preds = spark.createDataFrame([(7, "CCAT"), (1, "GCAT"), (30, "ECAT")], "article_id long, label string")
    lines = [r["line"] for r in model_files.write_predictions(preds, os.path.join(scratch, "p")).collect()]
    assert lines == ["DocClassifer [docId=1, label=GCAT]", "DocClassifer [docId=7, label=CCAT]",
                     "DocClassifer [docId=30, label=ECAT]"]


def test_numbering_does_not_depend_on_partitioning(spark):
    rows = spark.range(1, 50001).select(F.col("id").alias("article_id"), (F.col("id") * 7919 % 50000).alias("key"))
    for parts in (1, 7, 23):
        numbered = number_documents(rows.repartition(parts), ["key", "article_id"])
        expected = {a: i + 1 for i, (k, a) in enumerate(sorted((r["key"], r["article_id"]) for r in rows.collect()))}
        got = {r["article_id"]: r["doc_no"] for r in numbered.collect()}
        assert got == expected


def _plain_validation(rows):
    """Reasons per (shard, line_no) and the accepted word values, by the stated line rules."""
    import re

    number = re.compile(r"^[ \t\n\x0b\x0c\r]*(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|-Infinity)[ \t\n\x0b\x0c\r]*$")
    reasons, accepted = {}, {}
    for r in sorted(rows, key=lambda r: (r["shard"], r["line_no"])):
        fields = r["line"].split(",")
        key = (r["shard"], r["line_no"])
        if len(fields) != 5:
            reasons[key] = "field_count"
        elif not all(number.match(f) for f in fields[1:]):
            reasons[key] = "bad_number"
        elif fields[0] in accepted:
            reasons[key] = "repeated_word"
        else:
            accepted[fields[0]] = [float(f.strip(" \t\n\x0b\x0c\r")) for f in fields[1:]]
    return reasons, accepted


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_model_lines_match_plain_validation(spark, data_dir, folder):
    from topicbayes.plans import scoring_jobs

    tables = os.path.join(data_dir, folder)
    rows = spark.read.parquet(os.path.join(tables, "model_lines.parquet")).collect()
    reasons, accepted = _plain_validation(rows)
    got = {(r["shard"], r["line_no"]): r["reason"] for r in scoring_jobs.quarantine_model_lines(spark, tables).collect()}
    assert got == reasons
    long = scoring_jobs.read_likelihoods(spark, tables).collect()
    values = {}
    for r in long:
        values.setdefault(r["word"], {})[r["label"]] = r["log_likelihood"]
    assert {w: [v[c] for c in CLASSES] for w, v in values.items()} == accepted


def test_prediction_lines_come_back_in_order_from_several_files(spark, scratch):
    from topicbayes.sources.model_files import write_predictions

    rows = spark.createDataFrame([(k * 37 % 1000 - 500, "CCAT") for k in range(1000)], "article_id long, label string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lines = write_predictions(rows, os.path.join(scratch, "predictions"))
        found = [int(r["line"].split("docId=")[1].split(",")[0]) for r in lines.collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len([f for f in os.listdir(os.path.join(scratch, "predictions")) if f.startswith("part-")]) > 1
    assert found == sorted(found) and len(found) == 1000


def test_long_stop_lists_are_used_whole(spark):
    from topicbayes.operators.documents import cleaned_documents
    from topicbayes.sources.stopwords import collect_stopwords

    words = [f"stop{chr(97 + k % 26)}{chr(97 + k // 26 % 26)}{chr(97 + k // 676 % 26)}{chr(97 + k // 17576)}" for k in range(51_000)]
    lists = spark.createDataFrame([("stopwords", 1, "|".join(words))], "list_key string, stage int, entries string")
    stage1 = collect_stopwords(lists).stage1
    assert len(stage1) == 51_000
    docs = spark.createDataFrame([(1, f"alpha {words[0]} beta {words[-1]}")], "article_id long, body string")
    assert cleaned_documents(docs, stage1).first()["text"] == "alpha beta"


def test_larger_texts_are_cleaned_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(documents, "TASK_BYTES", 1000)
    docs = spark.createDataFrame([(i % 50, f"{'alpha ' * 200}{i % 50}") for i in range(100)], "article_id long, body string")
    tokens = documents.document_tokens(docs, ())
    assert tokens.rdd.getNumPartitions() >= 100
    assert sorted((r["article_id"], len(r["tokens"])) for r in tokens.collect()) == [(i, 200) for i in range(50)]


def test_substring_matches_of_more_tokens_are_summed_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(counts, "TASK_TOKENS", 5)
    tokens = spark.createDataFrame([(i, ["alpha", "alphabet", "alpha"]) for i in range(50)], "article_id long, tokens array<string>")
    freq = counts.substring_term_frequencies(tokens, ())
    assert freq.rdd.getNumPartitions() == 20
    assert sorted(map(tuple, freq.collect())) == [(i, *f) for i in range(50) for f in (("alpha", 3), ("alphabet", 1))]
