"""Label lines: parsing, corrections, pairing and audits."""

import os

from pyspark.sql import functions as F

from topicbayes.operators import labels as L
from topicbayes.plans import label_jobs

CLASSES = ("CCAT", "ECAT", "MCAT", "GCAT")

# Label lines and the class-like codes and classes they must give.
LINES = [
    ("C15,C151,CCAT", ["CCAT"], ["CCAT"]),
    ("MCAT, ECAT", ["MCAT", " ECAT"], ["MCAT", "ECAT"]),
    ("CCAT,CCAT", ["CCAT", "CCAT"], ["CCAT"]),
    ("XCAT,GCAT", ["XCAT", "GCAT"], ["GCAT"]),
    ("ccat,E21", [], []),
    ("", [], []),
    (None, [], []),
    ("CCAT,ECAT,MCAT,GCAT,XCAT", ["CCAT", "ECAT", "MCAT", "GCAT", "XCAT"], ["CCAT", "ECAT", "MCAT", "GCAT"]),
]


def test_label_lines(spark):
    df = spark.createDataFrame([(i, l) for i, (l, _, _) in enumerate(LINES)], "article_id long, codes string")
    got = {r["article_id"]: r["labels"] for r in df.select("article_id", L.class_like_codes(F.col("codes")).alias("labels")).collect()}
    classes = {r["article_id"]: r["classes"] for r in L.document_classes(df, CLASSES).collect()}
    for i, (_, codes, cls) in enumerate(LINES):
        assert got[i] == codes
        assert classes[i] == cls


def test_corrections_ignore_replays_and_order(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "topic_lines.parquet"))
    once = sorted(L.current_label_lines(lines).collect())
    replayed = sorted(L.current_label_lines(lines.unionByName(lines).orderBy(F.rand(7))).collect())
    assert once == replayed
    assert all(r["versions"] >= 1 for r in once)


def test_unpaired_positions_match_set_difference(spark, sf001):
    articles = {(r[0], r[1]) for r in spark.read.parquet(os.path.join(sf001, "articles.parquet")).select("batch_id", "line_no").collect()}
    labels = {(r[0], r[1]) for r in spark.read.parquet(os.path.join(sf001, "topic_lines.parquet")).select("batch_id", "line_no").collect()}
    got = {(r["batch_id"], r["line_no"]): r["side"] for r in label_jobs.unpaired_positions(spark, sf001).collect()}
    expected = {p: "article_only" for p in articles - labels} | {p: "label_only" for p in labels - articles}
    assert got == expected


def test_audit_flags(spark):
    current = spark.createDataFrame([(1, 1, "CCAT, CCAT,XCAT,,G15"), (1, 2, None), (2, 1, "ECAT")],
                                    "batch_id long, line_no long, codes string")
    positions = spark.createDataFrame([(10, 1, 1)], "article_id long, batch_id long, line_no long")
    got = {(r["batch_id"], r["line_no"]): tuple(r)[2:] for r in L.label_line_audit(current, positions, CLASSES).collect()}
    assert got == {(1, 1): (4, 1, 1, True, True), (1, 2): (0, 0, 0, False, False), (2, 1): (1, 1, 0, False, False)}
