"""Giving documents all the codes that editors would put on their label lines.

Every code has a model of its own: the words of documents that carry it against those of
documents with other codes only.  A document's score for a code is the mean lead of the code's
model over its known tokens, and it gets the code from a cutoff on that is learned from documents
scored by models trained without them.

A word keeps the values of all codes side by side, so a document's scores for them are summed
together.  Models of all folds and of the whole corpus share one table; a document reads the rows
of its own fold, new ones those of ``WHOLE``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicbayes.operators.labels import trim_code
from topicbayes.operators.scoring import token_occurrences
from topicbayes.session import reliable

#: The number of the model that no fold is left out of.
WHOLE = -1
#: How many codes are summed up side by side.
BLOCK = 50
#: How many values of the most common words are sent to every executor, at most: 32 MB.
BROADCAST_VALUES = 4_000_000


def document_codes(labelled: DataFrame, id_col: str = "article_id") -> DataFrame:
    """Each document's codes as on its label line: trimmed, not empty, each once."""
    pieces = F.transform(F.split(F.coalesce("codes", F.lit("")), ",", -1), trim_code)
    return labelled.select(id_col, F.array_distinct(F.filter(pieces, lambda code: code != "")).alias("codes"))


class CodeModels:
    """What every word tells about every code, by fold.

    Codes are numbered in blocks of up to ``BLOCK``.  ``common_words`` and ``other_words`` have word, fold, block
    and values, one for each code of the block.  ``offsets`` has fold, block, place, code and offset, the part
    of a score that no word changes.
    """

    def __init__(self, occurrences: DataFrame, common: Sequence[str], folds: int, stage2: Sequence[str]):
        """``occurrences`` has id, fold, codes, word and n for every training document; ``common`` lists the codes to learn."""
        every, spark = [*range(folds), WHOLE], occurrences.sparkSession
        self.width = min(BLOCK, len(common))
        places = [(code, i // BLOCK, i % BLOCK) for i, code in enumerate(common)]
        placed = spark.createDataFrame(places, "code string, block int, place int")
        known = occurrences.where(F.col("word").isNotNull() & ~F.col("word").isin(list(stage2)))
        left_in = lambda k: F.col("fold") != k
        per_fold = lambda value: F.array(*[F.struct(F.lit(k).alias("fold"), value(k).alias("n")) for k in every])
        coded = F.when(F.size("codes") > 0, F.col("n")).otherwise(0)
        seen = F.array(*[F.struct(F.lit(k).alias("fold"), F.count_if(left_in(k)).alias("documents"), F.sum(F.when(left_in(k), coded).otherwise(0)).alias("all")) for k in every])
        vocabulary = known.groupBy("word").agg(F.count("*").alias("spread"), seen.alias("seen")).select("word", "spread", F.inline("seen")).where("documents > 0")
        vocabulary = reliable(vocabulary, "code-vocabulary")
        of_code = known.select("fold", "word", "n", F.explode("codes").alias("code")).join(F.broadcast(placed), "code").groupBy("word", "code", "block", "place").agg(
            per_fold(lambda k: F.sum(F.when(left_in(k), F.col("n")).otherwise(0))).alias("counts")
        )
        counts = reliable(of_code.select("word", "code", "block", "place", F.inline("counts")).where("n > 0"), "code-counts")

        found = counts.groupBy("word", "fold", "block").agg(F.map_from_entries(F.collect_list(F.struct("place", "n"))).alias("found"))
        blocks = vocabulary.withColumn("block", F.explode(F.lit(sorted({block for _, block, _ in places}))))
        with_code = lambda place: F.coalesce(F.try_element_at("found", place), F.lit(0))
        value = lambda place: F.ln(with_code(place) + 1) - F.ln(F.col("all") - with_code(place) + 1)
        words = blocks.join(found, ["word", "fold", "block"], "left").select(
            "word", "spread", "fold", "block", F.transform(F.lit(list(range(self.width))), value).alias("values"))
        words = reliable(words, "code-words")
        room = max(1, BROADCAST_VALUES // (len(every) * max(1, len(common))))
        most_spread = vocabulary.select("word", "spread").distinct().orderBy(F.desc("spread"), "word").limit(room).select("word")
        most_spread = F.broadcast(reliable(most_spread, "common-words"))
        self.common_words = words.join(most_spread, "word", "left_semi").drop("spread")
        self.other_words = words.join(most_spread, "word", "left_anti").drop("spread")

        sizes = vocabulary.groupBy("fold").agg(F.count("*").alias("words"), F.sum("all").alias("total"))
        totals = counts.groupBy("fold", "code").agg(F.sum("n").alias("with_code"))
        grid = sizes.join(placed.withColumn("fold", F.explode(F.lit(every))), "fold").join(totals, ["fold", "code"], "left")
        with_code = F.coalesce("with_code", F.lit(0))
        offset = F.ln(F.col("total") - with_code + F.col("words")) - F.ln(with_code + F.col("words"))
        self.offsets = reliable(grid.select("fold", "block", "place", "code", offset.alias("offset")), "code-offsets")

    def scores(self, occurrences: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Every document's score for every code: keys, code and score; none for documents without known tokens.

        ``occurrences`` is read twice.  Common words make up most of a text.  Their values go to the documents, so that a task sums
        them up before anything moves; only the other words are brought together with theirs.
        """
        told = occurrences.join(F.broadcast(self.common_words), ["word", "fold"]).unionByName(occurrences.join(self.other_words, ["word", "fold"]))
        sums = told.groupBy(*keys, "fold", "block").agg(
            F.sum("n").alias("tokens"), *[F.sum(F.col("n") * F.get("values", F.lit(i))).alias(f"v_{i}") for i in range(self.width)]
        )
        means = sums.select(*keys, "fold", "block", "tokens", F.posexplode(F.array(*[f"v_{i}" for i in range(self.width)])).alias("place", "value"))
        score = F.round(F.col("value") / F.col("tokens") + F.col("offset"), 6)
        return means.join(F.broadcast(self.offsets), ["fold", "block", "place"]).select(*keys, "code", score.alias("score"))


def best_cutoffs(scored: DataFrame, carrying: DataFrame) -> DataFrame:
    """For each code the score from which on giving it agrees best with the editors (the F1 measure): code and cutoff.

    ``scored`` has code, score and carries, and is read twice; ``carrying`` has code and documents.  Ties
    take the higher score.  Scores are first counted in bands of a hundredth.  Had a band only its right
    ones, agreement in it would be highest; where even that is below what the end of some band reaches,
    its single scores need no look.
    """
    band = F.floor(F.col("score") * 100).alias("band")
    tally = [F.count("*").alias("given"), F.count_if("carries").alias("right")]
    agreement = lambda given, right: 2 * right / (given + F.col("documents"))
    total = lambda column: F.col(column) + F.col(f"{column}_before")
    above = Window.partitionBy("code").orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    before = [F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_before") for c in ("given", "right")]
    bands = scored.groupBy("code", band).agg(*tally).select("*", *before).join(F.broadcast(carrying), "code")
    reached = F.max(agreement(total("given"), total("right"))).over(Window.partitionBy("code"))
    possible = agreement(F.col("right") + F.col("given_before"), total("right"))
    # The slack is far above rounding errors; a band too many changes nothing.
    promising = bands.select("code", "band", "given_before", "right_before", "documents", (possible >= reached - 1e-9).alias("promising")).where("promising")
    promising = reliable(promising.drop("promising"), "score-bands")

    per_score = scored.select("*", band).join(F.broadcast(promising), ["code", "band"]).groupBy(*promising.columns, "score").agg(*tally)
    here = Window.partitionBy("code", "band").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = per_score.select("code", "score", "documents", "given_before", "right_before", *[F.sum(c).over(here).alias(c) for c in ("given", "right")])
    judged = counted.select("code", "score", agreement(total("given"), total("right")).alias("f1"))
    return judged.groupBy("code").agg(F.max_by("score", F.struct("f1", "score")).alias("cutoff"))


def assign_codes(tokens: DataFrame, codes: DataFrame, new_tokens: DataFrame, stage2: Sequence[str], least_documents: int = 10,
                 folds: int = 5, id_col: str = "article_id") -> DataFrame:
    """The codes of new documents: id, code, score and cutoff.

    ``tokens`` and ``codes`` describe the training documents.  Codes on fewer than
    ``least_documents`` of them are not learned.
    """
    members = F.coalesce("codes", F.array().cast("array<string>"))
    docs = tokens.join(codes.select(id_col, "codes"), id_col, "left").select(id_col, members.alias("codes"), F.explode_outer("tokens").alias("word"))
    fold = F.pmod(F.col(id_col), F.lit(folds)).cast("int")
    occurrences = reliable(docs.groupBy(id_col, "codes", "word").agg(F.count("word").alias("n")).withColumn("fold", fold), "coded-words")
    carried = occurrences.select(id_col, "codes").distinct().select(F.explode("codes").alias("code")).groupBy("code").agg(F.count("*").alias("documents"))
    common = reliable(carried.where(F.col("documents") >= least_documents), "common-codes")

    models = CodeModels(occurrences, [row["code"] for row in common.select("code").orderBy("code").collect()], folds, stage2)
    judged = models.scores(occurrences.where(F.size("codes") > 0), [id_col, "codes"])
    judged = reliable(judged.select("code", "score", F.array_contains("codes", F.col("code")).alias("carries")), "document-scores")
    cutoffs = best_cutoffs(judged, common)
    new_words = reliable(token_occurrences(new_tokens, id_col).withColumn("fold", F.lit(WHOLE)), "new-words")
    new = models.scores(new_words, [id_col])
    return new.join(F.broadcast(cutoffs), "code").where(F.col("score") >= F.col("cutoff")).select(id_col, "code", "score", "cutoff")
