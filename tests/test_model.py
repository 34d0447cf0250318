"""Training and scoring: a hand-worked model, substring counts, and whole-table checks."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tests import brute_force as bf
from topicbayes.operators.documents import document_tokens
from topicbayes.operators.scoring import best_labels, class_posteriors, score_documents
from topicbayes.operators.training import membership_array, train
from topicbayes.plans import model_jobs, scoring_jobs
from topicbayes.plans.corpus import NewsCorpus

CLASSES = ("CCAT", "ECAT", "MCAT", "GCAT")
STAGE2 = ("said", "that", "thought", "with")

# A six-document corpus with its label lines; no word contains another.
SMALL = [
    (1, "market profit profit", "C15,CCAT"),
    (2, "inflation budget", "E21,ECAT"),
    (3, "market bond", "ECAT,MCAT"),
    (4, "election budget", "GCAT,GPOL"),
    (5, "profit merger", "CCAT,MCAT"),
    (6, "weather", "X1"),
]
# Expected likelihood fractions per word, in class order.
FRACTIONS = {
    "bond": (1 / 13, 2 / 12, 2 / 12, 1 / 10),
    "budget": (1 / 13, 2 / 12, 1 / 12, 2 / 10),
    "election": (1 / 13, 1 / 12, 1 / 12, 2 / 10),
    "inflation": (1 / 13, 2 / 12, 1 / 12, 1 / 10),
    "market": (2 / 13, 2 / 12, 2 / 12, 1 / 10),
    "merger": (2 / 13, 1 / 12, 2 / 12, 1 / 10),
    "profit": (4 / 13, 1 / 12, 2 / 12, 1 / 10),
    "weather": (1 / 13, 1 / 12, 1 / 12, 1 / 10),
}
# Test texts with expected scores and label.
SCORED = [
    ("profit profit", (-3.455922, -6.068426, -4.682131, -6.396930), "CCAT"),
    ("bond", (-3.663562, -2.890372, -2.890372, -4.094345), "ECAT"),
    ("bond merger", (-5.535364, -5.375278, -4.682131, -6.396930), "MCAT"),
    ("election", (-3.663562, -3.583519, -3.583519, -3.401197), "GCAT"),
    ("inflation zebra", (-26.689413, -25.916223, -26.609370, -27.120195), "ECAT"),
    ("zebra", (-24.124463, -24.124463, -24.124463, -24.817610), "CCAT"),
    ("weather", (-3.663562, -3.583519, -3.583519, -4.094345), "ECAT"),
    ("", (-1.098612, -1.098612, -1.098612, -1.791759), "CCAT"),
]


def _small_model(spark, rows=SMALL, match="token"):
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    members = spark.createDataFrame(
        [(i, c.strip()) for i, _, line in rows for c in line.split(",")], "doc_id long, label string"
    ).where(F.col("label").isin(list(CLASSES)))
    tokens = document_tokens(docs, (), "doc_id", "text")
    return train(tokens, membership_array(members, "doc_id"), CLASSES, STAGE2, id_col="doc_id", match=match)


@pytest.mark.parametrize("match", ["token", "substring"])
def test_hand_worked_model(spark, match):
    model = _small_model(spark, match=match)
    got = {(r["word"], r["label"]): r["log_likelihood"] for r in model.likelihoods().collect()}
    assert len(got) == 32
    for word, fractions in FRACTIONS.items():
        for c, f in zip(CLASSES, fractions):
            assert got[(word, c)] == pytest.approx(math.log(f), abs=1e-12)
    assert model.log_priors == pytest.approx(tuple(math.log(x) for x in (2 / 6, 2 / 6, 2 / 6, 1 / 6)))
    assert model.class_totals == (5, 4, 4, 2)


def test_hand_worked_scores_and_labels(spark):
    model = _small_model(spark)
    docs = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(SCORED)], "doc_id long, text string")
    scores = score_documents(document_tokens(docs, (), "doc_id", "text"), model, "doc_id").collect()
    labels = {r["doc_id"]: r["label"] for r in best_labels(
        score_documents(document_tokens(docs, (), "doc_id", "text"), model, "doc_id"), CLASSES, "doc_id").collect()}
    for r in scores:
        expected = SCORED[r["doc_id"]][1]
        assert [round(r[f"s_{i}"], 6) for i in range(4)] == pytest.approx(expected, abs=2e-6)
        assert labels[r["doc_id"]] == SCORED[r["doc_id"]][2]


def test_substring_counts(spark):
    rows = [(1, "market markets supermarket", "CCAT"), (2, "ought thought", "ECAT"), (3, "beri beriberi", "MCAT")]
    token = {(r["word"], r["label"]): (r["freq"], r["log_likelihood"]) for r in _small_model(spark, rows).rows().collect()}
    sub = {(r["word"], r["label"]): (r["freq"], r["log_likelihood"])
           for r in _small_model(spark, rows, "substring").rows().collect()}
    assert len({w for w, _ in token}) == 6
    assert token[("market", "CCAT")] == (1, pytest.approx(math.log(2 / 9)))
    assert sub[("market", "CCAT")] == (3, pytest.approx(math.log(4 / 11)))
    assert token[("ought", "ECAT")] == (1, pytest.approx(math.log(2 / 7)))
    assert sub[("ought", "ECAT")] == (2, pytest.approx(math.log(3 / 8)))
    assert sub[("beri", "MCAT")] == (2, pytest.approx(math.log(3 / 9)))
    assert sub[("beri", "GCAT")] == (0, pytest.approx(math.log(1 / 6)))


def test_no_documents_is_an_error(spark):
    with pytest.raises(ValueError, match="no training documents"):
        _small_model(spark, [])


def test_every_score_minus_infinity_gives_first_class(spark):
    df = spark.createDataFrame([(1, float("-inf"), float("-inf"), float("-inf"), float("-inf")),
                                (2, -5.0, -5.0, -1.0, -1.0)], "doc_id long, s_0 double, s_1 double, s_2 double, s_3 double")
    got = {r["doc_id"]: (r["label"], r["tied"]) for r in best_labels(df, CLASSES, "doc_id").collect()}
    assert got == {1: ("CCAT", True), 2: ("MCAT", True)}
    post = class_posteriors(df, CLASSES, "doc_id").collect()
    assert all(r["posterior"] is None for r in post if r["doc_id"] == 1)
    assert sum(r["posterior"] for r in post if r["doc_id"] == 2) == pytest.approx(1.0)


def _brute_force_corpus(spark, tables):
    corpus = NewsCorpus(spark, tables)
    stop = corpus.stop_words
    articles = {r["article_id"]: r for r in corpus.articles.collect()}
    lines = {}
    for r in corpus.topic_lines.collect():
        key = (r["batch_id"], r["line_no"])
        if key not in lines or r["delivered_at"] > lines[key]["delivered_at"]:
            lines[key] = r
    docs = {a: bf.tokens(r["body"], stop.stage1) for a, r in articles.items()}
    classes = {}
    for a, r in articles.items():
        line = lines.get((r["batch_id"], r["line_no"]))
        codes = (line["codes"] or "") if line else ""
        classes[a] = {c.strip(" \t\n\x0b\x0c\r") for c in codes.split(",")} & set(CLASSES)
    return corpus, stop, docs, classes


@pytest.mark.parametrize("folder,match", [("sf0.01", "token"), ("odd", "token"), ("sf0.01", "substring")])
def test_training_matches_brute_force(spark, data_dir, folder, match):
    tables = os.path.join(data_dir, folder)
    _, stop, docs, classes = _brute_force_corpus(spark, tables)
    like, priors, counts, vocab = bf.train(docs, classes, stop.stage2, substring=(match == "substring"))
    job = model_jobs.train_model if match == "token" else model_jobs.train_model_substring
    rows = job(spark, tables).collect()
    assert len(rows) == 4 * len(vocab)
    for r in rows:
        assert r["freq"] == counts[r["label"]][r["word"]]
        assert r["log_likelihood"] == pytest.approx(like[(r["word"], r["label"])], abs=1e-12)
        assert r["log_prior"] == pytest.approx(priors[r["label"]]) or r["log_prior"] == priors[r["label"]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_train_and_classify_matches_brute_force(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    corpus, stop, docs, classes = _brute_force_corpus(spark, tables)
    like, priors, _, vocab = bf.train(docs, classes, stop.stage2)
    latest = {}
    for r in corpus.incoming.collect():
        if r["article_id"] not in latest or r["revision"] > latest[r["article_id"]]["revision"]:
            latest[r["article_id"]] = r
    got = {r["article_id"]: (r["label"], r["score"]) for r in scoring_jobs.train_and_classify(spark, tables).collect()}
    assert set(got) == set(latest)
    vocab_set = set(vocab)
    for a, r in latest.items():
        s = bf.score(bf.tokens(r["body"], stop.stage1), like, priors, vocab_set)
        label = bf.best(s)
        assert got[a][0] == label, a
        assert got[a][1] == pytest.approx(round(s[label], 6), abs=2e-6)


def test_sharded_and_incremental_training_equal_one_pass(spark, sf001):
    from topicbayes.plans import stream_jobs

    one = {(r["word"], r["label"]): (r["freq"], r["log_likelihood"]) for r in model_jobs.train_model(spark, sf001).collect()}
    for job in (model_jobs.train_sharded, stream_jobs.incremental_model_update):
        other = {(r["word"], r["label"]): (r["freq"], r["log_likelihood"]) for r in job(spark, sf001).collect()}
        assert other.keys() == one.keys()
        for k, (freq, ll) in one.items():
            assert other[k][0] == freq and other[k][1] == pytest.approx(ll, abs=1e-12)
    merged = sorted(model_jobs.merge_counts(spark, sf001).collect())
    assert merged == sorted(model_jobs.class_term_counts(spark, sf001).collect())


def test_likelihoods_sum_to_one_per_class(spark, sf001):
    sums = model_jobs.log_likelihoods(spark, sf001).groupBy("label").agg(F.sum(F.exp("log_likelihood")).alias("s"))
    for r in sums.collect():
        assert r["s"] == pytest.approx(1.0, abs=1e-9)


@pytest.fixture
def no_broadcast(spark):
    """Joins by shuffle, and splits every partition that stands out, however small."""
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    previous = {key: spark.conf.get(key, None) for key in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    yield
    for key, value in previous.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_shuffled_lookup_gives_the_same_scores(spark, sf001, request):
    corpus = NewsCorpus(spark, sf001)
    model = corpus.train("token")
    broadcast = score_documents(corpus.incoming_tokens(), model).collect()
    request.getfixturevalue("no_broadcast")
    shuffled = score_documents(corpus.incoming_tokens(), model)
    assert sorted(shuffled.collect()) == sorted(broadcast)
    assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()


def test_a_word_in_every_document_is_split_over_tasks(spark, no_broadcast):
    model = _small_model(spark)
    # Made-up documents: a known word in all of them, and a rare unknown one each.
    docs = spark.range(0, 60_000, 1, 8).select(F.col("id").alias("doc_id"), F.array(F.lit("profit"), F.concat(F.lit("rare"), "id")).alias("tokens"))
    scores = score_documents(docs, model, "doc_id")
    got = scores.groupBy("unknown_tokens", F.round("s_0", 6).alias("s")).count().collect()
    expected = math.log(2 / 6) + math.log(4 / 13) + math.log(1e-10)
    assert [(r["unknown_tokens"], r["count"]) for r in got] == [(1, 60_000)] and got[0]["s"] == pytest.approx(expected, abs=1e-5)
    scores.collect()
    assert "skew=true" in scores._jdf.queryExecution().executedPlan().toString()


def test_cross_validation_matches_five_separate_trainings(spark, sf001):
    corpus, stop, docs, classes = _brute_force_corpus(spark, sf001)
    got = {r["fold"]: (r["scored"], r["correct"]) for r in scoring_jobs.cross_validate_model(spark, sf001).collect()}
    for k in range(5):
        train_docs = {a: t for a, t in docs.items() if a % 5 != k}
        like, priors, _, vocab = bf.train(train_docs, classes, stop.stage2)
        scored = correct = 0
        for a, toks in docs.items():
            if a % 5 == k and classes[a]:
                scored += 1
                correct += bf.best(bf.score(toks, like, priors, set(vocab))) in classes[a]
        assert got[k] == (scored, correct)


def test_cross_validation_does_not_depend_on_the_join(spark, sf001, request):
    broadcast = scoring_jobs.cross_validate_model(spark, sf001).collect()
    request.getfixturevalue("no_broadcast")
    assert scoring_jobs.cross_validate_model(spark, sf001).collect() == broadcast


def test_unknown_tokens_never_change_a_label(spark):
    model = _small_model(spark)
    texts = [t for t, _, _ in SCORED]
    # Made-up words that are not in the vocabulary.
    padded = [f"{t} zyxw qqqq zyxw" for t in texts]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts + padded)], "doc_id long, text string")
    labels = {r["doc_id"]: r["label"] for r in best_labels(
        score_documents(document_tokens(docs, (), "doc_id", "text"), model, "doc_id"), CLASSES, "doc_id").collect()}
    n = len(texts)
    assert [labels[i] for i in range(n)] == [labels[i + n] for i in range(n)]


def test_training_does_not_depend_on_partitioning(spark, sf001):
    corpus = NewsCorpus(spark, sf001)
    tokens = corpus.tokens()
    results = []
    for parts in (1, 5, 17):
        model = train(tokens.repartition(parts), corpus.doc_classes().repartition(parts + 1), CLASSES,
                      corpus.stop_words.stage2)
        scores = score_documents(corpus.incoming_tokens().repartition(parts), model).collect()
        results.append((sorted(model.rows().collect()), sorted(scores)))
    assert results[0] == results[1] == results[2]


def test_match_substrings_equals_containment(spark):
    from topicbayes.operators.counts import match_substrings

    long_word = "ab" * 40
    tokens = ["market", "supermarkets", "beriberi", long_word + "zz", "x" + long_word, "été", "été" * 30,
              "q" * 70, "market"]
    words = ["market", "beri", "ber", long_word, "b" + "ab" * 39, "été", "t", "q" * 66, "zz", "absent"]
    got = match_substrings(
        spark.createDataFrame([(t,) for t in tokens], "token string"),
        spark.createDataFrame([(w,) for w in words], "word string"),
    ).collect()
    expected = {(t, w) for t in tokens for w in words if w in t}
    assert sorted((r["token"], r["word"]) for r in got) == sorted(expected)
    assert len(got) == len(expected)
