"""Jobs compared with their DuckDB reference SQL over whole tables."""

import os

import duckdb
import pytest

from topicbayes import oracle

TABLES = ["articles", "topic_lines", "feeds", "stop_lists", "incoming_articles", "review_labels"]


def _jobs():
    from topicbayes.plans import label_jobs, model_jobs, text_jobs

    return {
        "document_count": model_jobs.document_count,
        "read_documents": text_jobs.read_documents,
        "read_labels": label_jobs.read_labels,
        "apply_label_corrections": label_jobs.apply_label_corrections,
        "attach_labels": label_jobs.attach_labels,
        "parse_labels": label_jobs.parse_labels,
        "label_slots": label_jobs.label_slots,
        "explode_labels": label_jobs.explode_labels,
        "unpaired_positions": label_jobs.unpaired_positions,
        "class_document_counts": model_jobs.class_document_counts,
        "log_priors": model_jobs.log_priors,
        "feed_class_distribution": label_jobs.feed_class_distribution,
        "strip_entities": text_jobs.strip_entities,
        "strip_punctuation": text_jobs.strip_punctuation,
        "read_stopwords": text_jobs.read_stopwords,
        "normalize_text": text_jobs.normalize_text,
        "split_hyphens": text_jobs.split_hyphens,
        "split_symbols": text_jobs.split_symbols,
        "remove_stopwords": text_jobs.remove_stopwords,
    }


def _norm(value):
    if isinstance(value, float):
        return "-inf" if value == float("-inf") else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_reference_sql(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables, t)}.parquet')")
    jobs = _jobs()
    assert set(jobs) == set(oracle.QUERIES)
    for name, sql in oracle.QUERIES.items():
        df = jobs[name](spark, tables)
        cols = df.columns
        got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
        ref = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
        expected = sorted((tuple(_norm(v) for v in r) for r in ref), key=repr)
        assert got == expected, name
