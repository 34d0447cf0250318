"""Approximate jobs stay within their stated bounds of the exact answers."""

import pytest

from topicbayes.operators.sketches import frequent_terms
from topicbayes.plans import model_jobs


def test_vocabulary_estimate_within_three_percent(spark, sf001):
    exact = model_jobs.vocabulary_size(spark, sf001).collect()[0]["words"]
    estimate = model_jobs.approx_vocabulary_size(spark, sf001).collect()[0]["words_estimate"]
    assert abs(estimate - exact) <= 0.03 * exact


def test_frequent_terms_bounds(spark, sf001):
    exact = {(r["label"], r["word"]): r["freq"] for r in model_jobs.class_term_counts(spark, sf001).collect()}
    totals = {}
    for (label, _), n in exact.items():
        totals[label] = totals.get(label, 0) + n
    got = {(r["label"], r["word"]): r["freq_estimate"] for r in model_jobs.approx_frequent_terms(spark, sf001).collect()}
    for key, n in exact.items():
        t = totals[key[0]]
        if n >= 0.001 * t:
            assert key in got
        if n < 0.0005 * t:
            assert key not in got
    for key, estimate in got.items():
        assert abs(estimate - exact[key]) <= 0.0005 * totals[key[0]]


def test_frequent_terms_with_small_summaries_and_a_hot_word(spark):
    # One word holds a third of the tokens; summaries of 21 counters per partition.
    rows = [("A", "hot", 1)] * 3000 + [("A", f"w{i % 600}", 1) for i in range(6000)]
    df = spark.createDataFrame(rows, "label string, word string, n long").repartition(7)
    got = {r["word"]: r["freq_estimate"] for r in frequent_terms(df, ["A"], support=0.1, error=0.05).collect()}
    assert set(got) == {"hot"}
    assert got["hot"] == pytest.approx(3000, abs=0.05 * 9000)
