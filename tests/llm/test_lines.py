"""Lines that documents share, compared with plain Python."""

import hashlib
import os

import pytest

from topicbayes.llm import jobs, repeated_lines

WHITE = " \t\n\v\f\r"


def plain_python(rows, shortest=10, documents=2):
    """(doc_id, text) -> (doc_id, n_lines, n_dropped, text left), one row for each."""
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    found = []
    for doc_id, text in rows:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            held = holders[key(line)]
            first = min((i for i in held if i is not None), default=None)
            if len(key(line)) < shortest or len(held) < documents or doc_id == first:
                kept.append(line)
        found.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(found, key=repr)


def test_repeated_lines_match_plain_python(spark, docs):
    # Lines made up for the test.
    a, b, c = "All rights reserved.", "Überall und nirgends", "in three places"
    rows = [
        (5, f"{a}\n{b}\nshort\n{a}"), (3, f"  {a.upper()}\t\r\nshort\n\n{c}"), (9, f"{b.lower()}\n{b}\n{c}\n"), (10, c), (10, f"other text\n{c}"),
        (11, None), (12, ""), (13, "\n"), (None, f"{a}\nonly without id"), (None, "only without id"), (14, f"{a}x\n" * 3000 + a), (15, "éééééé  éé"), (16, "éééééé  éé"), (17, "éééééé éé"), (18, "éééééé éé"),
        (3, f"  {a.upper()}\t\r\nshort\n\n{c}"),
    ]
    for documents in (2, 3):
        table = docs(*rows).withColumnRenamed("source", "places")
        found = repeated_lines.drop_repeated_lines(table, documents=documents).select("doc_id", "n_lines", "n_dropped", "text").collect()
        assert sorted(map(tuple, found), key=repr) == plain_python(rows, documents=documents)
    assert repeated_lines.drop_repeated_lines(docs()).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_job_matches_plain_python_on_whole_tables(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "text").collect()]
    expected = [(i, n, dropped, hashlib.sha256(text.encode()).hexdigest()) for i, n, dropped, text in plain_python(rows)]
    assert sorted((tuple(r) for r in jobs.drop_shared_lines(spark, tables).collect()), key=repr) == sorted(expected, key=repr)
