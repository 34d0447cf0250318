"""Topic shares, explanations, suspect labels and review lists, compared with plain Python over whole tables."""

import math
import os
from collections import Counter, defaultdict

import pytest

from tests import brute_force as bf
from tests.test_model import _brute_force_corpus
from topicbayes.plans import review_jobs, scoring_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def plain(request, spark, data_dir):
    """The tables, the trained model and the newest revision of every incoming article with its tokens."""
    tables = os.path.join(data_dir, request.param)
    corpus, stop, docs, classes = _brute_force_corpus(spark, tables)
    like, priors, _, vocab = bf.train(docs, classes, stop.stage2)
    latest = {}
    for r in sorted(corpus.incoming.collect(), key=lambda r: r["revision"]):
        latest[r["article_id"]] = (r, bf.tokens(r["body"], stop.stage1))
    return tables, corpus, like, priors, set(vocab), latest


def two_best(scores):
    label = bf.best(scores)
    others = [c for c in bf.CLASSES if c != label]
    return label, bf.best({c: scores[c] for c in others}, others)


def test_topic_shares_are_at_the_maximum(spark, plain):
    tables, _, like, _, vocab, latest = plain
    shares = defaultdict(dict)
    for r in review_jobs.estimate_topic_shares(spark, tables).collect():
        shares[r["article_id"]][r["label"]] = r["share"]
    assert shares.keys() == latest.keys()
    for article, (_, toks) in latest.items():
        known = Counter(t for t in toks if t in vocab)
        p = dict.fromkeys(bf.CLASSES, 0.25)
        for _ in range(20_000):
            moved = dict.fromkeys(bf.CLASSES, 1.0)
            for t, n in known.items():
                terms = {c: p[c] * math.exp(like[t, c]) for c in bf.CLASSES}
                for c in bf.CLASSES:
                    moved[c] += n * terms[c] / sum(terms.values())
            moved = {c: v / sum(moved.values()) for c, v in moved.items()}
            change = max(abs(moved[c] / p[c] - 1) for c in bf.CLASSES)
            p = moved
            if change < 1e-6:
                break
        assert shares[article] == pytest.approx(p, rel=1e-3)
        assert sum(shares[article].values()) == pytest.approx(1)


def test_explanations_match_plain_python(spark, plain):
    tables, _, like, priors, vocab, latest = plain
    expected = {}
    for article, (_, toks) in latest.items():
        label, second = two_best(bf.score(toks, like, priors, vocab))
        weights = [(round(n * (like[w, label] - like[w, second]), 6), w, n) for w, n in Counter(t for t in toks if t in vocab).items()]
        for k, (weight, w, n) in enumerate(sorted((e for e in weights if e[0] > 0), key=lambda e: (-e[0], e[1]))[:5]):
            expected[article, k + 1] = (label, second, w, n, pytest.approx(weight, abs=2e-6))
    rows = review_jobs.explain_predictions(spark, tables).collect()
    assert {(r["article_id"], r["rank"]): tuple(r)[2:] for r in rows} == expected and len(rows) == len(expected)


def test_suspect_labels_match_separate_trainings(spark, plain):
    tables, *_ = plain
    corpus, stop, docs, classes = _brute_force_corpus(spark, tables)
    places = {r["article_id"]: (r["batch_id"], r["line_no"]) for r in corpus.articles.collect()}
    expected = {}
    for k in range(5):
        like, priors, _, vocab = bf.train({d: t for d, t in docs.items() if d % 5 != k}, classes, stop.stage2)
        for d in (d for d in docs if d % 5 == k and classes[d]):
            scores = bf.score(docs[d], like, priors, set(vocab))
            label = bf.best(scores)
            if label not in classes[d]:
                margin = scores[label] - max(scores[c] for c in classes[d])
                expected[d] = (*places[d], [c for c in bf.CLASSES if c in classes[d]], label, pytest.approx(margin, abs=2e-6))
    rows = review_jobs.find_suspect_labels(spark, tables).collect()
    assert {r["article_id"]: tuple(r)[1:] for r in rows} == expected and len(rows) == len(expected)
    folds = scoring_jobs.cross_validate_model(spark, tables).collect()
    assert len(rows) == sum(r["scored"] - r["correct"] for r in folds)


def test_review_lists_match_plain_python(spark, plain):
    tables, corpus, like, priors, vocab, latest = plain
    reviewed = {r["article_id"] for r in corpus.table("review_labels").collect()}
    days = defaultdict(list)
    for article, (r, toks) in latest.items():
        if article not in reviewed:
            scores = bf.score(toks, like, priors, vocab)
            label, second = two_best(scores)
            days[r["received_at"].date()].append((round(scores[label] - scores[second], 6), article, label, second))
    expected = {(day, k + 1): (a, label, second, pytest.approx(margin, abs=2e-6))
                for day, found in days.items() for k, (margin, a, label, second) in enumerate(sorted(found)[:10])}
    job = review_jobs.select_articles_for_review(spark, tables)
    assert {(r["day"], r["rank"]): tuple(r)[2:] for r in job.collect()} == expected
    plan = job._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_margins_of_classes_that_cannot_occur(spark):
    from topicbayes.operators.scoring import runner_up_columns

    low = -math.inf
    rows = [(1, low, low, low, low), (2, -5.0, low, low, low), (3, -1.0, -1.0000001, -3.0, low), (4, -9.0, -2.5, low, -2.0)]
    label, second, margin = runner_up_columns(bf.CLASSES)
    table = spark.createDataFrame(rows, "k int, s_0 double, s_1 double, s_2 double, s_3 double").select("k", label, second, margin)
    assert {r[0]: tuple(r)[1:] for r in table.collect()} == {
        1: ("CCAT", "ECAT", 0.0), 2: ("CCAT", "ECAT", math.inf), 3: ("CCAT", "ECAT", 0.0), 4: ("GCAT", "ECAT", 0.5)}
