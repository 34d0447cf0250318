"""Personal data and chat transcripts.  All names, numbers, keys and messages are made up."""

from pyspark.sql import functions as F

from topicbayes.llm import conversations, personal_data

KEYS = [f"{k:x}" * 40 for k in range(1, 7)]


def test_rules():
    spans = personal_data.rule_spans("a.b@c.de, x@y, 10.0.0.255 and 10.0.0.256, 4111 1111 1111 1111 or 4111 1111 1111 1112, +1 (555) 010-0199")
    assert [kind for *_, kind in spans] == ["email", "ip", "card", "phone"]
    assert personal_data.rule_spans("a@b.c@d.e") == [(0, 5, "email")] and personal_data.rule_spans("") == []
    assert personal_data.rule_spans("1" * 50_000 + "@" * 50_000) == []


def test_labels_lead_to_unseen_identifiers(docs):
    rows = [(k, f'before token = "{key}" after') for k, key in enumerate(KEYS)]
    rows += [(10, "TOKEN = 'Zx9-Unseen-Shape-7788'"), (11, "again Zx9-Unseen-Shape-7788 here"), (12, "size = 1234567890"), (13, None), (14, ""), (14, ""), (None, "mail a@b.cd")]
    found = {r["doc_id"]: r for r in personal_data.describe_personal_data(personal_data.find_personal_data(docs(*rows))).collect()}
    assert found[0]["spans"] == "secret:16:56" and found[10]["spans"] == "secret:9:30" and found[11]["spans"] == "secret:6:27"
    assert found[12]["spans"] == found[13]["spans"] == found[14]["spans"] == "" and found[None]["spans"] == "email:5:11"
    clean = {r["doc_id"]: (r["text"], r["n_chars"]) for r in personal_data.redact_documents(docs(*rows)).collect()}
    assert clean[10] == ("TOKEN = '[secret]'", 18) and clean[None][0] == "mail [email]" and clean[12] == ("size = 1234567890", None) and clean[13] == (None, None)
    assert personal_data.redact_documents(docs(*rows)).count() == len(rows) and personal_data.redact_documents(docs()).count() == 0


def test_short_identifiers_and_prose(docs):
    rows = [(k, f'token = "{key}"') for k, key in enumerate(KEYS)] + [(10, "token = Zx9-7788-ab"), (11, "again Zx9-7788-ab."), (12, "see x.org/Zx9-7788-ab/y")]
    rows += [(20 + k, f"my account number {key[::-1]}0 is") for k, key in enumerate(KEYS)] + [(30, "Account number 12345678"), (31, "so 12345678, yes"), (32, "so 87654321, in 2024")]
    found = {r["doc_id"]: r["spans"] for r in personal_data.describe_personal_data(personal_data.find_personal_data(docs(*rows))).collect()}
    assert [found[k] for k in (10, 11, 12)] == ["secret:8:19", "secret:6:17", "secret:10:21"]
    assert [found[k] for k in (20, 30, 31, 32)] == ["secret:18:59", "secret:15:23", "secret:3:11", ""]


MESSAGES = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TRICKY = "<turn>user<turn/>no</turn>\n<\\turn <\\\\/turn <"


def test_paths_and_ranks(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "a", 1.0), (1, 3, 1, "assistant", "b", 3.0), (1, 4, 3, "user", TRICKY, 1.0), (1, 5, 4, "assistant", TRICKY, None)]
    rows += [(2, 1, 9, None, None, 1.0), (2, 1, 9, None, None, 1.0), (3, 1, 2, "user", "loop", 1.0), (3, 2, 1, "user", "loop", 1.0), (None, 1, None, "user", "x", 1.0)]
    table = spark.createDataFrame(rows, MESSAGES).withColumn("leaf_id", F.lit("clash"))
    made = conversations.format_conversations(table)
    read = made.select("tree_id", "leaf_id", "branch", conversations.read_turns(F.col("formatted")).alias("turns"), conversations.masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    found = {(r["tree_id"], r["leaf_id"]): (r["branch"], [tuple(t) for t in r["turns"]], r["loss"]) for r in read.collect()}
    assert found == {
        (1, 5): (1, [("user", "q"), ("assistant", "b"), ("user", TRICKY), ("assistant", TRICKY)], "b" + TRICKY),
        (1, 2): (2, [("user", "q"), ("assistant", "a")], "a"), (2, 1): (1, [("", "")], ""),
    }
    assert [r["leaf_id"] for r in conversations.format_conversations(table.where("tree_id = 1"), branches=1).collect()] == [5]
    assert conversations.format_conversations(table.limit(0)).count() == 0


def test_long_chains_take_few_joins(spark):
    rows = [(1, k, k - 1 or None, "user" if k % 2 else "assistant", str(k), 0.0) for k in range(1, 301)]
    made = conversations.format_conversations(spark.createDataFrame(rows, MESSAGES)).collect()
    assert len(made) == 1 and made[0]["formatted"].count(conversations.END) == 300 and len(made[0]["loss_spans"]) == 150
