"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each entry is a query over the stored tables registered as views under their
names.  Tests compare the Spark job with it.
"""

# Whitespace a label code is trimmed of: space, tab, LF, VT, FF and CR.
_CODE_WS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

CURRENT_LABEL_LINES = """
SELECT batch_id, line_no, arg_max(codes, delivered_at) AS codes, max(delivered_at) AS delivered_at,
       count(DISTINCT delivered_at) AS versions
FROM topic_lines GROUP BY batch_id, line_no
"""

DOCUMENTS = """
SELECT DISTINCT article_id, batch_id, line_no, feed_id, coalesce(body, '') AS text FROM articles
"""

LABELLED = f"""
SELECT d.article_id, d.batch_id, d.line_no, c.codes
FROM ({DOCUMENTS}) d JOIN ({CURRENT_LABEL_LINES}) c USING (batch_id, line_no)
"""

CLASS_LIKE = "list_filter(string_split(coalesce(codes, ''), ','), lambda x: contains(x, 'CAT'))"

DOCUMENT_CLASSES = f"""
SELECT article_id, list_distinct(list_filter(list_transform(string_split(coalesce(codes, ''), ','),
       lambda x: trim(x, {_CODE_WS})), lambda x: x IN ('CCAT', 'ECAT', 'MCAT', 'GCAT'))) AS classes
FROM ({LABELLED})
"""

# What a Java-style trim strips: every character from U+0001 to U+0020.
_TRIM_CHARS = "(SELECT string_agg(chr(i::INTEGER), '') FROM range(1, 33) t(i))"

STAGE1_WORDS = f"""
SELECT list(DISTINCT lower(trim(w, {_CODE_WS}))) AS words
FROM (SELECT unnest(string_split(entries, '|')) AS w FROM stop_lists WHERE stage = 1)
WHERE lower(trim(w, {_CODE_WS})) <> ''
"""

CLASS_RANKS = "SELECT * FROM (VALUES ('CCAT', 1), ('ECAT', 2), ('MCAT', 3), ('GCAT', 4)) t(label, class_rank)"

QUERIES: dict[str, str] = {
    "document_count": "SELECT count(DISTINCT article_id) AS documents FROM articles",
    "read_documents": DOCUMENTS,
    "read_labels": """
        SELECT DISTINCT batch_id, line_no, delivered_at, string_split(codes, ',') AS codes FROM topic_lines
    """,
    "apply_label_corrections": CURRENT_LABEL_LINES,
    "attach_labels": LABELLED,
    "parse_labels": f"SELECT batch_id, line_no, {CLASS_LIKE} AS labels FROM ({CURRENT_LABEL_LINES})",
    "label_slots": f"""
        SELECT article_id,
               trim({CLASS_LIKE}[1], {_CODE_WS}) AS label_1, trim({CLASS_LIKE}[2], {_CODE_WS}) AS label_2,
               trim({CLASS_LIKE}[3], {_CODE_WS}) AS label_3, trim({CLASS_LIKE}[4], {_CODE_WS}) AS label_4
        FROM ({LABELLED})
    """,
    "explode_labels": f"""
        SELECT DISTINCT article_id, trim(unnest({CLASS_LIKE}), {_CODE_WS}) AS label FROM ({LABELLED})
    """,
    "unpaired_positions": """
        SELECT batch_id, line_no, 'article_only' AS side FROM
          (SELECT batch_id, line_no FROM articles EXCEPT SELECT batch_id, line_no FROM topic_lines)
        UNION ALL
        SELECT batch_id, line_no, 'label_only' AS side FROM
          (SELECT batch_id, line_no FROM topic_lines EXCEPT SELECT batch_id, line_no FROM articles)
    """,
    "class_document_counts": f"""
        SELECT r.label, r.class_rank, CAST(count(c.article_id) AS BIGINT) AS documents
        FROM ({CLASS_RANKS}) r LEFT JOIN ({DOCUMENT_CLASSES}) c ON list_contains(c.classes, r.label)
        GROUP BY r.label, r.class_rank
    """,
    "log_priors": f"""
        SELECT r.label, r.class_rank,
               CASE WHEN count(c.article_id) = 0 THEN CAST('-Infinity' AS DOUBLE)
                    ELSE ln(count(c.article_id) / (SELECT count(DISTINCT article_id) FROM articles)) END AS log_prior
        FROM ({CLASS_RANKS}) r LEFT JOIN ({DOCUMENT_CLASSES}) c ON list_contains(c.classes, r.label)
        GROUP BY r.label, r.class_rank
    """,
    "feed_class_distribution": f"""
        SELECT d.feed_id, f.lang, r.label,
               CAST(count(DISTINCT CASE WHEN list_contains(c.classes, r.label) THEN d.article_id END) AS BIGINT)
                 AS documents
        FROM (SELECT DISTINCT article_id, feed_id FROM articles) d
        CROSS JOIN ({CLASS_RANKS}) r
        LEFT JOIN ({DOCUMENT_CLASSES}) c ON c.article_id = d.article_id
        LEFT JOIN feeds f ON f.feed_id = d.feed_id
        GROUP BY d.feed_id, f.lang, r.label
    """,
    "strip_entities": """
        SELECT DISTINCT article_id, replace(replace(coalesce(body, ''), '&quot;', ''), '&amps', '') AS text
        FROM articles
    """,
    "strip_punctuation": """
        SELECT DISTINCT article_id, translate(coalesce(body, ''), ':;,.+/{}()&$*%''?=!', '') AS text FROM articles
    """,
    "normalize_text": r"""
        SELECT DISTINCT article_id, regexp_replace(lower(coalesce(body, '')), '[ \t\n\v\f\r]+', ' ', 'g') AS text
        FROM articles
    """,
    "split_hyphens": f"""
        SELECT DISTINCT article_id, trim(regexp_replace(coalesce(body, ''), '[- ]+', ' ', 'g'), {_TRIM_CHARS}) AS text
        FROM articles
    """,
    "split_symbols": r"""
        SELECT DISTINCT article_id, regexp_replace(coalesce(body, ''), '([\p{L}\p{Nd}_]+)', ' \1 ', 'g') AS text
        FROM articles
    """,
    "remove_stopwords": f"""
        SELECT DISTINCT article_id,
               array_to_string(list_filter(string_split(coalesce(body, ''), ' '),
                                           lambda p: NOT list_contains(s.words, lower(p))), ' ') AS text
        FROM articles, ({STAGE1_WORDS}) s
    """,
    "read_stopwords": f"""
        SELECT DISTINCT lower(trim(w, {_CODE_WS})) AS word, stage
        FROM (SELECT unnest(string_split(entries, '|')) AS w, stage FROM stop_lists WHERE stage IN (1, 2))
        WHERE lower(trim(w, {_CODE_WS})) <> ''
    """,
}
