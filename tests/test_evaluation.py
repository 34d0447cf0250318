"""Evaluation and windowed stream counts checked against plain Python."""

from collections import Counter
from datetime import timedelta

import pytest

from tests import brute_force as bf
from tests.test_model import _brute_force_corpus
from topicbayes.plans import scoring_jobs, stream_jobs


@pytest.fixture(scope="module")
def plain_results(spark, sf001):
    corpus, stop, docs, classes = _brute_force_corpus(spark, sf001)
    like, priors, _, vocab = bf.train(docs, classes, stop.stage2)
    vocab_set = set(vocab)
    rows = corpus.incoming.collect()

    def label(body):
        return bf.best(bf.score(bf.tokens(body, stop.stage1), like, priors, vocab_set))

    return corpus, rows, label


def test_hourly_volume_drops_late_rows(spark, sf001, plain_results):
    _, rows, label = plain_results
    best = {}
    for r in rows:
        if r["received_at"] <= r["published_at"] + timedelta(hours=6):
            if r["article_id"] not in best or r["revision"] > best[r["article_id"]]["revision"]:
                best[r["article_id"]] = r
    expected = Counter(
        (r["published_at"].replace(minute=0, second=0, microsecond=0), label(r["body"])) for r in best.values()
    )
    got = {(r["window_start"], r["label"]): r["articles"] for r in stream_jobs.stream_hourly_class_volume(spark, sf001).collect()}
    assert got == dict(expected)


def test_confusion_and_precision_recall(spark, sf001, plain_results):
    corpus, rows, label = plain_results
    latest = {}
    for r in rows:
        if r["article_id"] not in latest or r["revision"] > latest[r["article_id"]]["revision"]:
            latest[r["article_id"]] = r
    reviews = {}
    for r in corpus.table("review_labels").collect():
        if r["article_id"] not in reviews or r["reviewed_at"] > reviews[r["article_id"]]["reviewed_at"]:
            reviews[r["article_id"]] = r
    pairs = Counter()
    for a, r in reviews.items():
        actual = r["topic"].strip().upper()
        if actual in bf.CLASSES and a in latest:
            pairs[(actual, label(latest[a]["body"]))] += 1
    got = {(r["actual"], r["predicted"]): r["articles"] for r in scoring_jobs.evaluate_predictions(spark, sf001).collect()}
    assert got == {(a, p): pairs.get((a, p), 0) for a in bf.CLASSES for p in bf.CLASSES}
    for r in scoring_jobs.class_precision_recall(spark, sf001).collect():
        c = r["label"]
        tp = pairs.get((c, c), 0)
        support = sum(v for (a, _), v in pairs.items() if a == c)
        predicted = sum(v for (_, p), v in pairs.items() if p == c)
        assert (r["support"], r["predicted"], r["true_positives"]) == (support, predicted, tp)
        assert r["precision"] == (pytest.approx(tp / predicted) if predicted else None)
        assert r["recall"] == (pytest.approx(tp / support) if support else None)
