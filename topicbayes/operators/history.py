"""What the topic model knew at the start or end of each week.

Word counts only grow as articles come in.  So weekly counts, summed up week by week, give the
counts of every past model without training it.  A word keeps one entry for each week it
occurred in, and the model of a given date reads the latest entry before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicbayes.functions.dates import week_start
from topicbayes.operators.batches import each_batch, with_batch
from topicbayes.operators.counts import count_columns
from topicbayes.operators.model import log_prior
from topicbayes.operators.scoring import aggregate_scores, best_label_columns
from topicbayes.session import reliable


@dataclass
class WeeklyCorpus:
    """Documents by week, with running word counts.

    ``words`` has one row per document and distinct token: id, batch, week, classes, word and n.  ``counts``
    has one row per vocabulary word and week it occurred in: ``n_i`` = its occurrences in class i
    up to the end of that week, ``new_i`` = those of the week.  ``documents`` lists, in order, each week
    with documents: (week, documents, documents of each class), new in that week.
    """

    words: DataFrame
    counts: DataFrame
    documents: list[tuple[int, int, list[int]]]
    classes: tuple[str, ...]
    id_col: str


def by_week(tokens: DataFrame, doc_classes: DataFrame, weeks: DataFrame, classes: Sequence[str], stage2: Sequence[str],
            id_col: str = "article_id") -> WeeklyCorpus:
    """``weeks`` gives the running week number of every document."""
    members = F.coalesce(F.col("classes"), F.array().cast("array<string>"))
    docs = with_batch(tokens).join(weeks.select(id_col, "week"), id_col).join(doc_classes.select(id_col, "classes"), id_col, "left")
    exploded = docs.select(id_col, "batch", "week", members.alias("classes"), F.explode_outer("tokens").alias("word"))
    words = reliable(exploded.groupBy(id_col, "batch", "week", "classes", "word").agg(F.count("word").alias("n")), "weekly-words", ["batch"])

    documents = words.select(id_col, "week", "classes").distinct().groupBy("week").agg(
        F.count("*").alias("n"), *[F.count_if(F.array_contains("classes", c)).alias(f"c_{i}") for i, c in enumerate(classes)]
    ).orderBy("week").collect()
    vocabulary = words.where(F.col("word").isNotNull() & ~F.col("word").isin(list(stage2)))
    new = vocabulary.groupBy("word", "week").agg(
        *[F.sum(F.when(F.array_contains("classes", c), F.col("n")).otherwise(0)).alias(f"new_{i}") for i, c in enumerate(classes)]
    )
    so_far = Window.partitionBy("word").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = new.select("*", *[F.sum(f"new_{i}").over(so_far).alias(n) for i, n in enumerate(count_columns(classes))])
    return WeeklyCorpus(words, reliable(counts, "weekly-counts"), [(r["week"], r["n"], [r[f"c_{i}"] for i in range(len(classes))]) for r in documents],
                        tuple(classes), id_col)


def _past_models(corpus: WeeklyCorpus, ages: Sequence[int]) -> DataFrame:
    """Per week and age: trained_on, ``size_i`` = T(i) + |V| and ``p_i`` = the log prior of the model that old at the week's start.

    The table has one row per calendar week and age, and there is none where nothing had come in yet.
    """
    columns = range(len(corpus.classes))
    first_seen = corpus.counts.groupBy("word").agg(F.min("week").alias("week")).groupBy("week").agg(F.count("*").alias("words"))
    added = corpus.counts.groupBy("week").agg(*[F.sum(f"new_{i}").alias(f"new_{i}") for i in columns]).join(first_seen, "week", "left")
    per_week = {r["week"]: [r["words"] or 0, *(r[f"new_{i}"] for i in columns)] for r in added.collect()}
    # Running totals at the end of every week: documents, documents of each class, |V|, T of each class.
    totals = accumulate(([n, *of_class, *per_week.get(week, [0] * (1 + len(columns)))] for week, n, of_class in corpus.documents),
                        lambda a, b: [x + y for x, y in zip(a, b)])
    at_end = list(zip((week for week, _, _ in corpus.documents), totals))
    rows = []
    for week, _, _ in corpus.documents:
        for age in ages:
            known = next((total for end, total in reversed(at_end) if end < week - age), None)
            if known:
                n_docs, class_docs, (size, *class_totals) = known[0], known[1 : 1 + len(columns)], known[1 + len(columns) :]
                rows.append((week, age, n_docs, *[float(t + size) for t in class_totals], *[log_prior(d, n_docs) for d in class_docs]))
    schema = ["week int", "age_weeks int", "trained_on long", *[f"size_{i} double" for i in columns], *[f"p_{i} double" for i in columns]]
    return corpus.words.sparkSession.createDataFrame(rows, ", ".join(schema))


def backtest(corpus: WeeklyCorpus, ages: Sequence[int]) -> DataFrame:
    """How well each week's documents are classified by models that stopped learning ``ages`` weeks before it.

    Returns week_start, age_weeks, trained_on (documents), scored (documents with a class), correct
    and accuracy.
    """
    columns, id_col = range(len(corpus.classes)), corpus.id_col
    entry = F.struct("week", *count_columns(corpus.classes))
    histories = corpus.counts.groupBy("word").agg(F.array_sort(F.collect_list(entry)).alias("history"))
    models = _past_models(corpus, ages)
    latest = lambda age: F.try_element_at(F.filter("history", lambda h: h["week"] < F.col("week") - F.lit(age)), F.lit(-1))
    versions = F.array(*[F.struct(F.lit(age).alias("age_weeks"), latest(age).alias("counts")) for age in ages])
    likelihoods = [F.when(F.col("counts").isNotNull(), F.ln((F.col(f"counts.n_{i}") + 1) / F.col(f"size_{i}"))) for i in columns]
    priors = [f"p_{i}" for i in columns]

    def score(words: DataFrame) -> DataFrame:
        versioned = words.join(histories, "word", "left").select(id_col, "week", "classes", "word", "n", F.inline(versions))
        aged = versioned.join(F.broadcast(models), ["week", "age_weeks"])
        return aggregate_scores(aged, [id_col, "week", "age_weeks", "classes", *priors], likelihoods, [F.col(p) for p in priors])

    scores = each_batch(corpus.words.where(F.size("classes") > 0), score)
    label, _, _ = best_label_columns(corpus.classes)
    judged = scores.groupBy("week", "age_weeks").agg(F.count("*").alias("scored"), F.count_if(F.array_contains("classes", label)).alias("correct"))
    counted = models.join(judged, ["week", "age_weeks"], "left").select(
        week_start(F.col("week")).alias("week_start"), "age_weeks", "trained_on", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("scored", "correct")]
    )
    return counted.select("*", F.when(F.col("scored") > 0, F.col("correct") / F.col("scored")).alias("accuracy"))


def _top_words(corpus: WeeklyCorpus, k: int) -> DataFrame:
    """The k most frequent words of every class at the end of each week: week, label, words.

    Counts never fall, so a word that did not occur in a week can't climb in it.  The list of a
    week therefore comes from the list before and from the k first among the words of that week;
    only these few are compared further.
    """
    weeks = [week for week, _, _ in corpus.documents]
    entries = F.array(*[F.struct(F.lit(c).alias("label"), F.col(f"new_{i}").alias("new"), F.col(n).alias("freq"))
                        for i, (c, n) in enumerate(zip(corpus.classes, count_columns(corpus.classes)))])
    order = Window.partitionBy("label", "week").orderBy(F.desc("freq"), "word")
    risen = corpus.counts.select("word", "week", F.inline(entries)).where("new > 0")
    candidates = risen.select("*", F.row_number().over(order).alias("place")).where(F.col("place") <= k)
    until = F.lead("week").over(Window.partitionBy("label", "word").orderBy("week"))
    lasting = candidates.select("label", "word", "freq", F.col("week").alias("since"), until.alias("until"))
    in_force = F.filter(F.lit(weeks), lambda w: (w >= F.col("since")) & F.coalesce(w < F.col("until"), F.lit(True)))
    ranked = lasting.select("label", "word", "freq", F.explode(in_force).alias("week")).select("*", F.row_number().over(order).alias("place"))
    return ranked.where(F.col("place") <= k).groupBy("week", "label").agg(F.array_sort(F.collect_set("word")).alias("words"))


def weekly_drift(corpus: WeeklyCorpus, k: int = 20) -> DataFrame:
    """How each week's documents changed the k most frequent words of every class.

    Returns week_start, label, new_documents (of the week and class), entered, dropped and kept, for
    every week with documents but the first.
    """
    spark = corpus.words.sparkSession
    grid = [(before, week, c, of_class[i]) for (before, _, _), (week, _, of_class) in zip(corpus.documents, corpus.documents[1:])
            for i, c in enumerate(corpus.classes)]
    if not grid:
        return spark.createDataFrame([], "week_start date, label string, new_documents long, entered array<string>, dropped array<string>, kept int")
    lists = reliable(_top_words(corpus, k), "top-words")
    steps = spark.createDataFrame(grid, "before int, week int, label string, new_documents long")
    former = lists.select(F.col("week").alias("before"), "label", F.col("words").alias("former"))
    none = F.array().cast("array<string>")
    compared = steps.join(lists, ["week", "label"], "left").join(former, ["before", "label"], "left").select(
        week_start(F.col("week")).alias("week_start"), "label", "new_documents", F.coalesce("words", none).alias("words"), F.coalesce("former", none).alias("former")
    )
    return compared.select("week_start", "label", "new_documents", F.array_except("words", "former").alias("entered"),
                           F.array_except("former", "words").alias("dropped"), F.size(F.array_intersect("words", "former")).alias("kept"))
