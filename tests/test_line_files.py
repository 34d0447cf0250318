"""Line files: numbering under any split size, and training and classifying from files."""

import os

import pytest

from topicbayes.plans.line_files import classify_line_files, train_line_files
from topicbayes.sources.line_files import number_text_lines, read_stop_list_file
from topicbayes.sources.stopwords import StopWords, collect_stopwords


def _write(path, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_numbering_with_many_splits(spark, scratch):
    folder = os.path.join(scratch, "numbers")
    os.makedirs(folder)
    _write(os.path.join(folder, "a.txt"), [str(i) for i in range(1, 50001)])
    _write(os.path.join(folder, "b.txt"), [str(i) for i in range(50001, 60001)])
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = number_text_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == 60000
    assert all(r["doc_id"] == int(r["text"]) for r in rows)
    assert all(r["line_no"] == int(r["text"]) - (50000 if r["file"].endswith("b.txt") else 0) for r in rows)


DOCS = ["market profit profit", "inflation budget", "market bond", "election budget", "profit merger", "weather"]
LABELS = ["C15,CCAT", "E21,ECAT", "ECAT,MCAT", "GCAT,GPOL", "CCAT,MCAT", "X1"]
TESTS = ["profit profit", "bond", "bond merger", "election", "inflation zebra", "zebra", "weather", ""]
EXPECTED = ["CCAT", "ECAT", "MCAT", "GCAT", "ECAT", "CCAT", "ECAT", "CCAT"]


@pytest.mark.parametrize("labels", [LABELS, LABELS + ["CCAT", "GCAT"]])
def test_train_and_classify_from_line_files(spark, scratch, labels):
    _write(os.path.join(scratch, "docs.txt"), DOCS)
    _write(os.path.join(scratch, "labels.txt"), labels)
    _write(os.path.join(scratch, "test.txt"), TESTS)
    stop = StopWords(("about", "because", "into"), ("said", "that", "thought", "with"))
    model_dir = os.path.join(scratch, "model")
    model = train_line_files(spark, os.path.join(scratch, "docs.txt"), os.path.join(scratch, "labels.txt"), stop,
                             model_dir)
    assert model.n_docs == 6 and model.class_docs == (2, 2, 2, 1)
    lines = classify_line_files(spark, os.path.join(scratch, "test.txt"), os.path.join(model_dir, "likelihoods"),
                                os.path.join(model_dir, "priors"), stop, os.path.join(scratch, "out")).collect()
    assert [r["line"] for r in lines] == [
        f"DocClassifer [docId={i + 1}, label={label}]" for i, label in enumerate(EXPECTED)
    ]
    with pytest.raises(Exception):
        train_line_files(spark, os.path.join(scratch, "docs.txt"), os.path.join(scratch, "labels.txt"), stop,
                         model_dir)


def test_fewer_label_lines_than_documents(spark, scratch):
    _write(os.path.join(scratch, "docs.txt"), DOCS)
    _write(os.path.join(scratch, "labels.txt"), LABELS[:3])
    model = train_line_files(spark, os.path.join(scratch, "docs.txt"), os.path.join(scratch, "labels.txt"),
                             StopWords(), os.path.join(scratch, "model"))
    assert model.n_docs == 6 and model.vocab_size == 8 and model.class_docs == (1, 2, 1, 0)


def test_stop_list_file(spark, scratch):
    path = os.path.join(scratch, "stop.properties")
    _write(path, ["stopwords:about|Into||upon |didn't", "stopwords1:said|that", "specialChar:&(quote;)"])
    stop = collect_stopwords(read_stop_list_file(spark, path))
    assert stop == StopWords(("about", "didn't", "into", "upon"), ("said", "that"))
