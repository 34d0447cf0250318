"""More documents are scored in more batches, with the same results."""

import pytest
from pyspark.sql import functions as F

from topicbayes.operators import batches
from topicbayes.operators.cross_validation import cut_into_folds, grid_accuracy, suspect_labels
from topicbayes.operators.history import backtest, by_week

CLASSES = ("A", "B")


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents in 40 partitions, and their classes; every seventh document carries the wrong class."""
    docs = [(i, ["bank", "rate", f"w{i % 9}"] if i % 2 else ["goal", "team", "team", f"w{i % 9}"]) for i in range(200)]
    tokens = spark.createDataFrame(docs, "article_id long, tokens array<string>").repartition(40, "article_id")
    classes = spark.createDataFrame([(i, [CLASSES[(i + (i % 7 == 0)) % 2]]) for i in range(200)], "article_id long, classes array<string>")
    return tokens, classes


def in_one_and_in_five(monkeypatch, prepare, score):
    """The rows of both ways; the session has 8 shuffle partitions."""
    found = []
    for size, expected in ((5, 1), (1, 5)):
        monkeypatch.setattr(batches, "TEXTS_PER_TASK", size)
        prepared = prepare()
        assert prepared.words.select("batch").distinct().count() == expected
        found.append(sorted(map(tuple, score(prepared).collect())))
    return found


def test_suspect_labels_do_not_depend_on_batches(corpus, monkeypatch):
    one, five = in_one_and_in_five(monkeypatch, lambda: cut_into_folds(*corpus, CLASSES, (), 5, "article_id"), suspect_labels)
    assert one == five and [r[0] for r in one] == list(range(0, 200, 7))


def test_tuning_does_not_depend_on_batches(corpus, monkeypatch):
    one, five = in_one_and_in_five(monkeypatch, lambda: cut_into_folds(*corpus, CLASSES, (), 5, "article_id"),
                                   lambda folds: grid_accuracy(folds, (0.1, 1.0), (1, 30)))
    assert one == five and [r[2:4] for r in one] == [(200, 171)] * 4


def test_backtests_do_not_depend_on_batches(corpus, monkeypatch):
    tokens, classes = corpus
    weeks = tokens.select("article_id", (F.col("article_id") / 50).cast("int").alias("week"))
    one, five = in_one_and_in_five(monkeypatch, lambda: by_week(tokens, classes, weeks, CLASSES, ()), lambda weekly: backtest(weekly, (0, 1)))
    assert one == five and [r[1:4] for r in one] == [(0, 50, 50), (0, 100, 50), (1, 50, 50), (0, 150, 50), (1, 100, 50)]
