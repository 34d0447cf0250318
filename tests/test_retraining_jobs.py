"""Tuning, backtesting, drift and release, compared with plain Python over whole tables."""

import os
from collections import Counter
from datetime import timedelta

import pytest

from tests import brute_force as bf
from tests.test_model import _brute_force_corpus
from topicbayes.plans import retraining_jobs, scoring_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def plain(request, spark, data_dir):
    tables = os.path.join(data_dir, request.param)
    return tables, *_brute_force_corpus(spark, tables)


def _monday(articles):
    return {r["article_id"]: (r["ingested_at"] - timedelta(days=r["ingested_at"].weekday())).date() for r in articles}


def test_tuning_matches_separate_trainings(spark, plain):
    tables, _, stop, docs, classes = plain
    rows = retraining_jobs.tune_model(spark, tables).collect()
    got = {(r["smoothing"], r["min_documents"]): (r["scored"], r["correct"]) for r in rows}
    assert len(rows) == 12
    expected = {}
    for a, m in got:
        scored = correct = 0
        for k in range(5):
            like, priors, _, vocab = bf.train({d: t for d, t in docs.items() if d % 5 != k}, classes, stop.stage2, smoothing=a, least_documents=m)
            known = set(vocab)
            for d, toks in docs.items():
                if d % 5 == k and classes[d]:
                    scored += 1
                    correct += bf.best(bf.score(toks, like, priors, known)) in classes[d]
        expected[a, m] = (scored, correct)
    assert got == expected
    best = max(got, key=lambda pair: (got[pair][1], pair[1], pair[0]))
    assert [(r["smoothing"], r["min_documents"]) for r in rows if r["chosen"]] == [best]
    folds = scoring_jobs.cross_validate_model(spark, tables).collect()
    assert got[1.0, 1] == (sum(r["scored"] for r in folds), sum(r["correct"] for r in folds))


def test_the_best_pair_is_trained_on_everything(spark, plain):
    tables, corpus, stop, docs, classes = plain
    folds = retraining_jobs.cut_into_folds(corpus.tokens(), corpus.doc_classes(), corpus.classes, stop.stage2, 5, "article_id")
    model = retraining_jobs.train_on_all_folds(folds, smoothing=0.1, min_documents=5)
    like, priors, counts, _ = bf.train(docs, classes, stop.stage2, smoothing=0.1, least_documents=5)
    rows = {(r["word"], r["label"]): r for r in model.rows().collect()}
    assert rows.keys() == like.keys()
    for (w, c), r in rows.items():
        assert r["freq"] == counts[c][w] and r["log_likelihood"] == pytest.approx(like[w, c], abs=1e-12) and r["log_prior"] == priors[c]


def test_backtest_matches_separate_trainings(spark, plain):
    tables, corpus, stop, docs, classes = plain
    week = _monday(corpus.articles.collect())
    expected = {}
    for start in set(week.values()):
        for age in (0, 4, 12):
            known = {d: t for d, t in docs.items() if week[d] < start - timedelta(weeks=age)}
            if known:
                like, priors, _, vocab = bf.train(known, classes, stop.stage2)
                new = [d for d in docs if week[d] == start and classes[d]]
                hits = sum(bf.best(bf.score(docs[d], like, priors, set(vocab))) in classes[d] for d in new)
                expected[start, age] = (len(known), len(new), hits, hits / len(new) if new else None)
    rows = retraining_jobs.backtest_retraining(spark, tables).collect()
    assert {(r["week_start"], r["age_weeks"]): tuple(r)[2:] for r in rows} == expected and len(rows) == len(expected)


def test_drift_matches_weekly_trainings(spark, plain):
    tables, corpus, stop, docs, classes = plain
    week = _monday(corpus.articles.collect())
    counts, before, expected = {c: Counter() for c in bf.CLASSES}, None, {}
    for start in sorted(set(week.values())):
        new = [d for d in docs if week[d] == start]
        for d in new:
            for c in classes[d]:
                counts[c].update(t for t in docs[d] if t not in set(stop.stage2))
        top = {c: {w for w, _ in sorted(n.items(), key=lambda e: (-e[1], e[0]))[:20]} for c, n in counts.items()}
        if before:
            for c in bf.CLASSES:
                expected[start, c] = (sum(c in classes[d] for d in new), sorted(top[c] - before[c]), sorted(before[c] - top[c]), len(top[c] & before[c]))
        before = top
    rows = retraining_jobs.model_drift_by_week(spark, tables).collect()
    assert {(r["week_start"], r["label"]): tuple(r)[2:] for r in rows} == expected and len(rows) == len(expected)


def test_a_model_is_released_only_if_it_wins(spark, plain, monkeypatch):
    tables, corpus, _, _, _ = plain
    written = []
    monkeypatch.setattr(retraining_jobs.NewsCorpus, "save_model", lambda self, model, name="model": written.append(name))
    rows = {r["actual"]: r for r in retraining_jobs.release_model(spark, tables).collect()}
    saved = {r["article_id"]: r["label"] for r in scoring_jobs.classify_with_model_files(spark, tables).collect()}
    new = {r["article_id"]: r["label"] for r in scoring_jobs.best_label(spark, tables).collect()}
    reviews = {}
    for r in sorted(corpus.table("review_labels").collect(), key=lambda r: r["reviewed_at"]):
        reviews[r["article_id"]] = r["topic"].strip(" \t\n\x0b\x0c\r").upper()
    cases = Counter((t, saved[a] == t, new[a] == t) for a, t in reviews.items() if a in new and t in bf.CLASSES)
    for c in bf.CLASSES:
        both, old, fresh, none = (cases[c, *case] for case in ((True, True), (True, False), (False, True), (False, False)))
        assert tuple(rows[c])[1:6] == (both + old + fresh + none, both, old, fresh, none)
    wins = sum(r["only_new_right"] for r in rows.values()) > sum(r["only_saved_right"] for r in rows.values())
    assert {r["released"] for r in rows.values()} == {wins} and written == ["released-model"] * wins
