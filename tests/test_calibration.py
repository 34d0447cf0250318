"""Calibrated confidence, training with unlabelled articles, and confusion by language, against plain Python."""

import math
import os
from collections import Counter, defaultdict

import pytest

from tests import brute_force as bf
from tests.test_model import _brute_force_corpus
from topicbayes.operators.calibration import add_confidence, learn_steps
from topicbayes.operators.semi_supervised import train_with_unlabelled
from topicbayes.plans import retraining_jobs, review_jobs, scoring_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def plain(request, spark, data_dir):
    """The tables, the corpus, each incoming article's newest revision with its scores, and the reviewed topics."""
    tables = os.path.join(data_dir, request.param)
    corpus, stop, docs, classes = _brute_force_corpus(spark, tables)
    like, priors, _, vocab = bf.train(docs, classes, stop.stage2)
    latest = {r["article_id"]: r for r in sorted(corpus.incoming.collect(), key=lambda r: r["revision"])}
    tokens = {a: bf.tokens(r["body"], stop.stage1) for a, r in latest.items()}
    scores = {a: bf.score(t, like, priors, set(vocab)) for a, t in tokens.items()}
    reviews = {r["article_id"]: r["topic"].strip(" \t\n\x0b\x0c\r").upper() for r in sorted(corpus.table("review_labels").collect(), key=lambda r: r["reviewed_at"])}
    actual = {a: t for a, t in reviews.items() if t in bf.CLASSES and a in latest}
    return tables, corpus, stop, docs, classes, latest, tokens, scores, actual


def closest_rising(points):
    """{margin: worth sum, count} -> {margin: confidence} by the max-min formula of isotonic regression."""
    order = sorted(points)
    totals = [(0, 0)]
    for m in order:
        totals.append((totals[-1][0] + points[m][0], totals[-1][1] + points[m][1]))
    mean = lambda a, b: (totals[b + 1][0] - totals[a][0]) / (totals[b + 1][1] - totals[a][1])
    return {m: max(min(mean(a, b) for b in range(k, len(order))) for a in range(k + 1)) for k, m in enumerate(order)}


def test_confidence_is_the_closest_rising_function(spark):
    rows = [(float(m), right) for m, rights in {0: "01", 1: "1", 2: "000", 3: "11", 5: "0", 6: "111", math.inf: "1101"}.items() for right in (c == "1" for c in rights)]
    steps = learn_steps(spark.createDataFrame(rows, "margin double, right boolean").repartition(5))
    points = defaultdict(lambda: [0, 0])
    for m, right in rows:
        points[m][0] += right
        points[m][1] += 1
    expected = closest_rising(points)
    found = add_confidence(spark.createDataFrame([(m,) for m in [*expected, -4.0, 2.5, 1e9]], "margin double"), steps).collect()
    assert {r["margin"]: r["confidence"] for r in found} == pytest.approx(expected | {-4.0: expected[0.0], 2.5: expected[2.0], 1e9: expected[6.0]})
    none = learn_steps(spark.createDataFrame([], "margin double, right boolean"))
    assert add_confidence(spark.createDataFrame([(1.0,)], "margin double"), none).first()["confidence"] is None


def test_calibration_over_whole_tables(spark, plain):
    tables, _, _, _, _, _, _, scores, actual = plain
    rows = {r["article_id"]: r for r in review_jobs.calibrate_confidence(spark, tables).collect()}
    assert rows.keys() == scores.keys()
    points = defaultdict(lambda: [0, 0])
    for a, topic in actual.items():
        points[rows[a]["margin"]][0] += rows[a]["label"] == topic
        points[rows[a]["margin"]][1] += 1
    expected = closest_rising(points)
    for a, r in rows.items():
        label = bf.best(scores[a])
        assert r["label"] == label
        assert r["margin"] == pytest.approx(scores[a][label] - max(s for c, s in scores[a].items() if c != label), abs=2e-6)
        assert r["confidence"] == pytest.approx(expected[max((m for m in expected if m <= r["margin"]), default=min(expected))])
    assert sum(rows[a]["confidence"] for a in actual) == pytest.approx(sum(right for right, _ in points.values()))


def test_confusion_by_feed_language(spark, plain):
    tables, corpus, _, _, _, latest, _, scores, actual = plain
    languages = {r["feed_id"]: r["lang"] for r in corpus.table("feeds").collect()}
    pairs = Counter((languages.get(latest[a]["feed_id"]), t, bf.best(scores[a])) for a, t in actual.items())
    expected = {}
    for lang in {lang for lang, _, _ in pairs}:
        for t in bf.CLASSES:
            of = sum(pairs[lang, t, p] for p in bf.CLASSES)
            expected |= {(lang, t, p): (pairs[lang, t, p], pairs[lang, t, p] / of if of else None) for p in bf.CLASSES}
    rows = scoring_jobs.feed_language_confusion(spark, tables).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == expected and len(rows) == len(expected)


def test_unlabelled_articles_take_part_in_training(spark, plain):
    tables, _, stop, docs, classes, _, tokens, _, _ = plain
    every = {d: Counter(t) for d, t in (docs | tokens).items()}
    vocab = {t for words in every.values() for t in words} - set(stop.stage2)
    members = {d: {c: float(c in classes.get(d, ())) for c in bf.CLASSES} for d in every}
    open_docs = [d for d in every if not classes.get(d)]

    def train():
        n = {c: Counter() for c in bf.CLASSES}
        for d, words in every.items():
            for c, m in members[d].items():
                if m:
                    for t, k in words.items():
                        if t in vocab:
                            n[c][t] += m * k
        sizes = {c: sum(n[c].values()) + len(vocab) for c in bf.CLASSES}
        of_class = {c: sum(m[c] for m in members.values()) for c in bf.CLASSES}
        return n, sizes, {c: math.log(k / len(every)) if k else -math.inf for c, k in of_class.items()}

    n, sizes, priors = train()
    for _ in range(10):
        for d in open_docs:
            s = {c: priors[c] + sum(k * (math.log((n[c][t] + 1) / sizes[c]) if t in vocab else math.log(1e-10)) for t, k in every[d].items()) for c in bf.CLASSES}
            top = max(s.values())
            e = {c: math.exp(v - top) if v > -math.inf else 0.0 for c, v in s.items()}
            members[d] = {c: v / sum(e.values()) for c, v in e.items()}
        n, sizes, priors = train()
    rows = retraining_jobs.train_with_unlabelled_articles(spark, tables).collect()
    assert len(rows) == 4 * len(vocab)
    for r in rows:
        c = r["label"]
        assert r["log_likelihood"] == pytest.approx(math.log((n[c][r["word"]] + 1) / sizes[c]), abs=1e-6)
        assert r["log_prior"] == pytest.approx(priors[c], abs=1e-9)


def test_tables_of_tokens_are_counted_apart_but_learned_from_together(spark):
    schema = "article_id long, tokens array<string>"
    labelled = spark.createDataFrame([(1, ["rate", "bank", "bank"]), (2, ["goal", "team"]), (3, [])], schema).repartition(11, "article_id")
    incoming = spark.createDataFrame([(4, ["bank", "loan"]), (5, ["team", "cup", "cup"])], schema).repartition(13, "article_id")
    classes = spark.createDataFrame([(1, ["A"]), (2, ["B"])], "article_id long, classes array<string>")
    learn = lambda *args, **more: train_with_unlabelled(*args, classes, ("A", "B"), ("rate",), 2, **more)
    apart, together = learn(labelled, more_tokens=[incoming]), learn(labelled.unionByName(incoming))
    assert apart.log_priors == pytest.approx(together.log_priors)
    rows = [{r["word"]: tuple(r)[1:] for r in m.table.collect()} for m in (apart, together)]
    assert rows[0].keys() == rows[1].keys() == {"bank", "goal", "team", "loan", "cup"}
    assert all(rows[0][w] == pytest.approx(rows[1][w]) for w in rows[0])
