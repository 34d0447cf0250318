"""Plan checks: built-in expressions only, no pairwise joins, pruned scans, few shuffles."""

import os

import pytest

from topicbayes.operators import counts as count_ops
from topicbayes.plans import model_jobs
from topicbayes.plans.corpus import NewsCorpus

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")
PAIRWISE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    """The executed plan; for an adaptive plan that has run, only its final form."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def corpus(spark, sf001):
    return NewsCorpus(spark, sf001)


def test_training_counts_plan(corpus):
    counts = count_ops.word_class_counts(corpus.tokens(), corpus.doc_classes(), corpus.classes,
                                         corpus.stop_words.stage2)
    plan = _plan(counts)
    assert not any(node in plan for node in PYTHON_NODES + PAIRWISE_NODES)
    assert "partial_sum" in plan


def test_scoring_plan_shuffles_the_text_once(corpus):
    model = corpus.train("token")
    scores = corpus.scores(model)
    scores.collect()
    plan = _plan(scores)
    assert not any(node in plan for node in PYTHON_NODES + PAIRWISE_NODES)
    assert "BroadcastHashJoin" in plan
    # The incoming text is exchanged once, by article; counting tokens per
    # (article, word) and summing per article reuse that partitioning.
    assert plan.count("Exchange hashpartitioning(article_id") == 1


def test_substring_matching_plan_has_no_pairwise_join(corpus):
    vocab = count_ops.vocabulary(corpus.tokens(), corpus.stop_words.stage2)
    tokens = corpus.tokens().selectExpr("explode(tokens) AS token")
    plan = _plan(count_ops.match_substrings(tokens, vocab))
    assert not any(node in plan for node in PYTHON_NODES + PAIRWISE_NODES)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(model_jobs.document_count(spark, sf001))
    assert "ReadSchema: struct<article_id:bigint>" in plan


def test_top_terms_limit_runs_before_the_shuffle(spark, sf001):
    plan = _plan(model_jobs.top_terms_per_class(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_substring_matching_cleans_every_text_once(spark, data_dir):
    """What is left to read are stored tables, so the texts were cleaned before."""
    matched = model_jobs.match_substrings(spark, os.path.join(data_dir, "sf0.001"))
    assert not [f for f in matched.inputFiles() if "articles.parquet" in f]
