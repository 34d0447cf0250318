"""Jobs around scores and stored models, compared with plain Python over the whole odd table."""

import math
import os
from collections import defaultdict

import pytest

from tests import brute_force as bf
from tests.test_model import _brute_force_corpus
from topicbayes.plans import model_jobs, scoring_jobs, text_jobs


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    corpus, stop, docs, classes = _brute_force_corpus(spark, tables)
    latest = {r["article_id"]: r for r in sorted(corpus.incoming.collect(), key=lambda r: r["revision"])}
    incoming = {a: bf.tokens(r["body"], stop.stage1) for a, r in latest.items()}
    return tables, corpus, stop, docs, classes, latest, incoming


def scores_of(odd, substring=False):
    _, _, stop, docs, classes, _, incoming = odd
    like, priors, _, vocab = bf.train(docs, classes, stop.stage2, substring=substring)
    return like, {a: bf.score(toks, like, priors, set(vocab)) for a, toks in incoming.items()}


def test_scores_labels_posteriors_and_the_wide_model(spark, odd):
    tables = odd[0]
    like, scores = scores_of(odd)
    long = {(r["article_id"], r["label"]): r["score"] for r in scoring_jobs.score_documents(spark, tables).collect()}
    assert long == {(a, c): pytest.approx(s, abs=2e-6) for a, own in scores.items() for c, s in own.items()}
    for r in scoring_jobs.best_label(spark, tables).collect():
        own = {c: long[r["article_id"], c] for c in bf.CLASSES}
        assert r["label"] == bf.best(own) and r["tied"] == (list(own.values()).count(max(own.values())) > 1)
    shares = defaultdict(dict)
    for r in scoring_jobs.class_posteriors(spark, tables).collect():
        shares[r["article_id"]][r["label"]] = r["posterior"]
    for a, own in scores.items():
        terms = {c: math.exp(s - max(own.values())) for c, s in own.items()}
        assert shares[a] == pytest.approx({c: t / sum(terms.values()) for c, t in terms.items()}, abs=1e-9)
    wide = {(r["word"], c): r[c.lower()] for r in model_jobs.likelihood_table(spark, tables).collect() for c in bf.CLASSES}
    assert wide.keys() == like.keys() and all(v == pytest.approx(like[k], abs=1e-12) for k, v in wide.items())


def test_labels_of_the_substring_model(spark, odd):
    _, scores = scores_of(odd, substring=True)
    rows = scoring_jobs.train_and_classify_substring(spark, odd[0]).collect()
    assert {r["article_id"]: r["label"] for r in rows} == {a: bf.best(own) for a, own in scores.items()}
    assert all(r["score"] == pytest.approx(scores[r["article_id"]][r["label"]], abs=2e-6) for r in rows)


def test_accuracy_by_feed_and_prediction_lines(spark, odd):
    tables, corpus, _, _, _, latest, _ = odd
    _, scores = scores_of(odd)
    labels = {a: bf.best(own) for a, own in scores.items()}
    reviews = {r["article_id"]: r["topic"].strip(" \t\n\x0b\x0c\r").upper() for r in sorted(corpus.table("review_labels").collect(), key=lambda r: r["reviewed_at"])}
    feeds = defaultdict(list)
    for a, topic in reviews.items():
        if a in latest and topic in bf.CLASSES:
            feeds[latest[a]["feed_id"]].append(labels[a] == topic)
    rows = scoring_jobs.accuracy_by_feed(spark, tables).collect()
    assert sorted(map(tuple, rows)) == sorted((f, len(hits), sum(hits), sum(hits) / len(hits)) for f, hits in feeds.items())
    lines = [r["line"] for r in scoring_jobs.write_predictions(spark, tables).collect()]
    assert lines == [f"DocClassifer [docId={a}, label={labels[a]}]" for a in sorted(labels)]


def test_positions_priors_and_contained_words(spark, odd):
    tables, corpus, stop, docs, _, _, _ = odd
    places = sorted({(r["batch_id"], r["line_no"], r["article_id"]) for r in corpus.articles.collect()})
    assert {tuple(r) for r in text_jobs.number_lines(spark, tables).select("article_id", "doc_no").collect()} == {(a, k + 1) for k, (_, _, a) in enumerate(places)}
    first = min(corpus.table("prior_lines").collect(), key=lambda r: (r["shard"], r["line_no"]))["line"]
    assert [tuple(r) for r in scoring_jobs.read_priors(spark, tables).orderBy("class_rank").collect()] == [(c, k + 1, float(p)) for k, (c, p) in enumerate(zip(bf.CLASSES, first.split(",")))]
    tokens = {t for toks in docs.values() for t in toks}
    vocab = tokens - set(stop.stage2)
    pairs = {(t, t[i:j]) for t in tokens for i in range(len(t)) for j in range(i + 1, len(t) + 1) if t[i:j] in vocab}
    assert {tuple(r) for r in model_jobs.match_substrings(spark, tables).collect()} == pairs


def test_most_substrings_are_dropped_before_they_move(spark):
    from pyspark.sql import functions as F

    from topicbayes.operators.counts import _may_be_word

    vocab = spark.range(20_000).select(F.concat(F.lit("w"), "id").alias("word"))
    strings = vocab.unionByName(spark.range(50_000).select(F.concat(F.lit("x"), "id").alias("word")))
    passed = strings.where(_may_be_word(F.xxhash64("word"), vocab, 20_000)).groupBy(F.substring("word", 1, 1)).count().collect()
    found = {r[0]: r[1] for r in passed}
    assert found["w"] == 20_000 and found["x"] < 50_000 / 7
