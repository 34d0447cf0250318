"""Chat transcripts from reply trees, formatted for training.

A tree's messages point to their parents.  Self-joins that double their reach each time list
every path from a root to a leaf; the paths of a tree are ranked by score, and each chosen one
becomes a single conversation with marked turns.  Everything runs as built-in DataFrame
operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicbayes.session import reliable

#: A turn is TURN, its role, SAYS, its text, END.
TURN, SAYS, END = "<turn>", "<turn/>", "</turn>\n"


def escape(text: Column) -> Column:
    """Adds a backslash inside anything in a text that could be taken for one of the three marks."""
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    """The exact text that was escaped."""
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", "<$1$2")


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """Every message of every root-to-leaf path: tree_id, leaf_id, message_id and its distance from the leaf.

    ``messages`` has tree_id, message_id and parent_id, without repeats.  After k self-joins each
    message knows its ancestor 2^k steps up, so a tree of depth d takes about log2(d) of them.
    A message whose parent is missing is a root.  Messages that are their own ancestors lie on no
    path.
    """
    node = messages.select("tree_id", "message_id", "parent_id")
    known = node.select("tree_id", F.col("message_id").alias("up"))
    steps = node.select("tree_id", "message_id", F.col("parent_id").alias("up")).join(known, ["tree_id", "up"])
    jumps, largest = [], node.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    while True:
        steps = reliable(steps.select("tree_id", "message_id", "up"), "ancestors")
        if steps.isEmpty() or 1 << len(jumps) > largest:
            break
        jumps.append(steps)
        steps = steps.join(steps.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next")), ["tree_id", "up"])
        steps = steps.select("tree_id", "message_id", F.col("next").alias("up"))
    parents = jumps[0].select("tree_id", F.col("up").alias("message_id")).distinct() if jumps else None
    leaves = node.join(parents, ["tree_id", "message_id"], "left_anti") if jumps else node
    path = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("distance"))
    for k, jump in reversed(list(enumerate(jumps))):
        above = path.join(jump, ["tree_id", "message_id"])
        path = path.unionByName(above.select("tree_id", "leaf_id", F.col("up").alias("message_id"), (F.col("distance") + (1 << k)).alias("distance")))
        path = reliable(path, "paths") if k else path
    return path


def format_conversations(messages: DataFrame, branches: int | None = None, trained_role: str = "assistant") -> DataFrame:
    """The best ``branches`` paths of every tree (all without a number), each as one conversation.

    ``messages`` has tree_id, message_id, parent_id, role, text and score.  Paths rank by their
    mean score, ties by leaf_id.  Returns tree_id, leaf_id, branch (rank from 1), score, formatted,
    and loss_spans: where in ``formatted`` the texts of ``trained_role`` lie, as start and end in
    code points.

    A null role or text is an empty one, a null score counts as 0.  Rows without tree_id or
    message_id belong to no tree and are left out.  Of rows that share both, the smallest counts.
    """
    named = messages.where(F.col("tree_id").isNotNull() & F.col("message_id").isNotNull())
    content = F.struct("parent_id", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")], F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    unique = reliable(named.groupBy("tree_id", "message_id").agg(F.min(content).alias("m")).select("tree_id", "message_id", "m.*"), "messages")
    paths = root_to_leaf_paths(unique).join(unique.drop("parent_id"), ["tree_id", "message_id"])
    before_text = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    said = escape(F.col("text"))
    turns = paths.select("tree_id", "leaf_id", "distance", "score", (F.col("role") == trained_role).alias("trained"), before_text.alias("head"), said.alias("said"))
    upward = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("distance")).rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.sum(F.length("head") + F.length("said") + len(END)).over(upward), F.lit(0)) + F.length("head")
    placed = turns.withColumn("start", begins)
    turn = F.struct((-F.col("distance")).alias("at"), F.concat("head", "said", F.lit(END)).alias("part"), "trained", "start", (F.col("start") + F.length("said")).alias("end"))
    grouped = placed.groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("score"), F.array_sort(F.collect_list(turn)).alias("turns"))
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")
    ranked = grouped.withColumn("branch", F.row_number().over(best))
    if branches is not None:
        ranked = ranked.where(F.col("branch") <= branches)
    spans = F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")))
    return ranked.select("tree_id", "leaf_id", "branch", "score", F.array_join(F.col("turns.part"), "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of structs of role and text."""
    parts = F.filter(F.split(formatted, END), lambda part: part != "")

    def turn(part: Column) -> Column:
        halves = F.split(F.substring(part, len(TURN) + 1, 2**31 - 1), SAYS, 2)
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(parts, turn)


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def describe_conversations(conversations: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: turns, text under the loss mask, and digests of both."""
    read = conversations.select(
        F.col("tree_id").alias("conv_id"), read_turns(F.col("formatted")).alias("turns"),
        masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss"), 256).alias("loss_sha256"), "formatted_chars",
    )
