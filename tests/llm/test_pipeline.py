"""The whole pipeline over a small table with made-up texts."""

import os
import random

from pyspark.sql import functions as F

from tests.llm.conftest import words


def test_every_stage_takes_effect(spark, docs, scratch):
    import corpus_pipeline

    pick = random.Random(3)
    prose = lambda seed: " ".join(words(seed, 60))
    rows = [(k, prose(k), "en") for k in range(20)] + [(30, prose(3) + " x", "en"), (31, None, None), (32, "12 34", "en"), (33, prose(90), None), (34, prose(91) + " mail a@b.cd", "en")]
    pick.shuffle(rows)
    table = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], docs().schema)
    table.write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, " ".join(words(90, 60)[10:40]))], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    current = table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, scratch)
        assert current.columns == table.columns, name
    left = {r["doc_id"]: r["text"] for r in current.collect()}
    assert set(left) == set(range(20)) | {34} and left[34].endswith("mail [email]")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(left)


def test_documents_stay_when_none_has_a_language(spark, docs):
    import corpus_pipeline

    left = corpus_pipeline.keep_known_languages(spark, docs((1, "some words"), (2, "12 34"), (3, None), (4, "é")), "")
    assert {r["doc_id"] for r in left.collect()} == {1, 4}


def test_one_of_each_exact_copy_stays(spark, docs):
    import corpus_pipeline

    a, b, c = (" ".join(words(k, 40)) for k in (1, 2, 3))
    left = corpus_pipeline.drop_near_duplicates(spark, docs((1, a), (1, a), (2, a), (3, b), (None, b), (None, c), (None, c)), "")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left.collect()) == [(0, c), (1, a), (3, b)]


def test_a_repeated_doc_id_removes_no_other_text(spark, docs, scratch):
    import corpus_pipeline

    a, b, test = (" ".join(words(k, 60)) for k in (1, 2, 3))
    spark.createDataFrame([(1, test)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    current = docs((1, a), (5, a), (5, b), (5, test), (None, test), (6, None)).withColumn("lang", F.when(F.col("doc_id") == 1, "en"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, scratch)
        assert {(1, a), (5, b)} <= {(r["doc_id"], r["text"]) for r in current.collect()}, name
    assert {(r["doc_id"], r["text"], r["lang"]) for r in current.collect()} == {(1, a, "en"), (5, b, "en")}
