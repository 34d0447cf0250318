"""Term counts: vocabulary, per-document and per-class counts, substring matching.

Class membership travels with each document as a small array, and a token
occurrence adds one to every class its document carries.  So a single
aggregation keyed by word yields both the vocabulary and every class count,
with map-side partial aggregation absorbing frequent words.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicbayes.functions.text import drop_stopword_tokens
from topicbayes.session import reliable

#: The size of the largest map of hashed vocabulary words, as a power of two.
MAP_BITS = 28
#: About how many of the documents' distinct tokens a task gets when their matches are summed up.
TASK_TOKENS = 300_000


def count_columns(classes: Sequence[str]) -> list[str]:
    return [f"n_{i}" for i in range(len(classes))]


def _class_flags(classes: Sequence[str]) -> list[Column]:
    members = F.coalesce(F.col("classes"), F.array().cast("array<string>"))
    return [F.array_contains(members, c).cast("long").alias(f"f_{i}") for i, c in enumerate(classes)]


def with_classes(tokens: DataFrame, doc_classes: DataFrame, id_col: str) -> DataFrame:
    """Attach each document's class array; unlabelled documents get NULL."""
    return tokens.join(doc_classes.select(id_col, "classes"), id_col, "left")


def vocabulary(tokens: DataFrame, stage2: Sequence[str]) -> DataFrame:
    """V: the distinct non-stage-2 tokens of all documents."""
    return (
        tokens.select(F.explode(drop_stopword_tokens(F.col("tokens"), stage2)).alias("word"))
        .distinct()
    )


def word_class_counts(tokens: DataFrame, doc_classes: DataFrame, classes: Sequence[str],
                      stage2: Sequence[str], id_col: str = "article_id", by: Sequence[str] = ()) -> DataFrame:
    """One row per word of V with ``n_i`` = occurrences in documents carrying class i.

    Every word of V appears, with zeros for words seen only in unlabelled
    documents.  ``by`` names columns of ``tokens`` to count apart, such as
    the shard a document belongs to.
    """
    docs = with_classes(tokens, doc_classes, id_col).select(
        *by, drop_stopword_tokens(F.col("tokens"), stage2).alias("tokens"), *_class_flags(classes)
    )
    flags = [f"f_{i}" for i in range(len(classes))]
    exploded = docs.select(*by, F.explode("tokens").alias("word"), *flags)
    return exploded.groupBy(*by, "word").agg(*[F.sum(f).alias(n) for f, n in zip(flags, count_columns(classes))])


def term_frequencies(tokens: DataFrame, stage2: Sequence[str], id_col: str = "article_id") -> DataFrame:
    """f(w,d): per document and vocabulary word, the number of equal tokens.

    The documents arrive partitioned by id, so grouping by (id, word) adds no
    shuffle.
    """
    kept = tokens.select(id_col, F.explode(drop_stopword_tokens(F.col("tokens"), stage2)).alias("word"))
    return kept.groupBy(id_col, "word").agg(F.count(F.lit(1)).alias("freq"))


def class_term_counts_long(counts: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Long form (label, word, freq) of a wide count table, positive counts only."""
    entries = F.array(*[
        F.struct(F.lit(c).alias("label"), F.col(n).alias("freq"))
        for c, n in zip(classes, count_columns(classes))
    ])
    return counts.select("word", F.explode(entries).alias("e")).select(
        "e.label", "word", "e.freq"
    ).where(F.col("freq") > 0)


def words_of(tokens: DataFrame, stage2: Sequence[str]) -> DataFrame:
    """The ``token`` column without stage-2 words, as ``word``."""
    words = tokens.select(F.col("token").alias("word"))
    return words.where(~F.col("word").isin(list(stage2))) if stage2 else words


def _may_be_word(key: Column, vocab: DataFrame, words: int) -> Column:
    """Whether a string's hash can be that of a vocabulary word, by a map with one bit for each hash value.

    The map has at least eight bits a word up to 2**MAP_BITS bits (32 MB), so at most an eighth
    of the other strings pass; of larger vocabularies more pass, which only costs time.  It is the result
    of a scalar subquery, rows of 512 numbers of 64 bits.
    """
    bits = 1 << min(MAP_BITS, max(15, (8 * words).bit_length()))
    place = lambda hashed: F.pmod(hashed, F.lit(bits).cast("long"))
    cell, bit = (lambda p: F.shiftright(p, 6)), (lambda p: (p % 64).cast("int"))
    set_bits = vocab.select(place(F.xxhash64("word")).alias("p")).select(cell(F.col("p")).alias("cell"), F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col("p"))).alias("bits"))
    cells = set_bits.unionByName(vocab.sparkSession.range(bits >> 6).select(F.col("id").alias("cell"), F.lit(0).cast("long").alias("bits")))
    in_order = lambda number: F.array_sort(F.collect_list(F.struct(number, "bits")))["bits"].alias("bits")
    rows = cells.groupBy("cell").agg(F.bit_or("bits").alias("bits")).groupBy(F.shiftright("cell", 9).alias("row")).agg(in_order("cell"))
    found = F.get(F.get(rows.agg(in_order("row")).scalar(), F.shiftright(place(key), 15).cast("int")), (cell(place(key)) % 512).cast("int"))
    return F.getbit(found, bit(place(key))) == 1


def match_substrings(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """Pairs (token, word) with word in V occurring inside token, each pair once.

    An equi-join replaces a containment test of every token with every word:
    each token is cut into its substrings of the lengths that V's words have.
    Most substrings are no words, and a compact map of V's hashes drops them
    before anything moves.  The others travel as a hash with their token's
    number, so rows stay small however long the token is, and a match is
    confirmed on the text.  A substring that very many tokens share, such as
    ``er``, makes a skewed partition, which adaptive execution splits.

    ``vocab`` is read several times; pass a stored table where it is costly.
    """
    numbered = reliable(tokens.select("token").distinct().withColumn("number", F.monotonically_increasing_id()), "tokens")
    known = vocab.agg(F.count("*").alias("words"), F.array_sort(F.collect_set(F.length("word"))).alias("lengths")).first()
    lengths = F.lit([n for n in known["lengths"] if n]).cast("array<int>")
    cuts = numbered.select("number", "token", F.explode(F.filter(lengths, lambda n: n <= F.length("token"))).alias("len"))
    cuts = cuts.select("number", "token", "len", F.explode(F.sequence(F.lit(1), F.length("token") - F.col("len") + 1)).alias("start"))
    hashed = cuts.select("number", F.xxhash64(F.substring("token", F.col("start"), F.col("len"))).alias("key"))
    hashed = hashed.where(_may_be_word(F.col("key"), vocab, known["words"]))
    found = hashed.join(vocab.select("word", F.xxhash64("word").alias("key")), "key").select("number", "word").distinct()
    return found.join(numbered, "number").where(F.contains("token", "word")).select("token", "word")


def substring_word_class_counts(tokens: DataFrame, doc_classes: DataFrame, classes: Sequence[str],
                                stage2: Sequence[str], id_col: str = "article_id") -> DataFrame:
    """n(w,c) with substring counting: a token adds to every word of V it contains.

    A token occurrence counts at most once per word.  Every word of V appears,
    with zeros where it matched nothing in labelled documents.  One pass over
    the documents counts every token per class; that table, written once,
    gives V (its non-stage-2 tokens), the tokens to match and their counts.
    """
    columns = count_columns(classes)
    per_token = word_class_counts(tokens, doc_classes, classes, (), id_col).withColumnRenamed("word", "token")
    per_token = reliable(per_token, "token-counts")
    vocab = words_of(per_token, stage2)
    labelled = per_token.where(sum(F.col(n) for n in columns) > 0)
    pairs = match_substrings(labelled, vocab)
    matched = pairs.join(labelled, "token").groupBy("word").agg(*[F.sum(n).alias(n) for n in columns])
    return vocab.join(matched, "word", "left").select(
        "word", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in columns]
    )


def substring_term_frequencies(tokens: DataFrame, stage2: Sequence[str], id_col: str = "article_id") -> DataFrame:
    """Per document and word of V, the number of token occurrences containing the word.

    The documents are read once, into a table of their token counts that
    also gives V and the tokens to match.  The matches are dealt out by
    document before they are summed, to more tasks where there are more tokens,
    since a task holds the sums of all its documents' words at once.
    """
    occurrences = reliable(
        tokens.select(id_col, F.explode("tokens").alias("token")).groupBy(id_col, "token").agg(F.count(F.lit(1)).alias("occ")),
        "document-tokens",
    )
    pairs = match_substrings(occurrences, words_of(occurrences, stage2).distinct())
    least = int(occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(least, math.ceil(occurrences.count() / TASK_TOKENS))
    matched = occurrences.join(pairs, "token").select(id_col, "word", "occ").repartition(tasks, id_col)
    return matched.groupBy(id_col, "word").agg(F.sum("occ").alias("freq"))


def document_statistics(documents: DataFrame, doc_classes: DataFrame, classes: Sequence[str],
                        id_col: str = "article_id") -> tuple[int, list[int]]:
    """N and N(c), in one small aggregation over document ids and class arrays."""
    docs = documents.select(id_col).distinct().join(doc_classes.select(id_col, "classes"), id_col, "left")
    row = docs.select(*_class_flags(classes)).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(f"f_{i}")).alias(f"c_{i}") for i in range(len(classes))],
    ).collect()[0]
    return int(row["n"]), [int(row[f"c_{i}"] or 0) for i in range(len(classes))]
