"""A stored count state that new documents are merged into.

The state is what a model is derived from: the wide word count table (every
vocabulary word, one count per class), N, N(c), and the ids of the updates
merged so far.  Each merge writes a new version of the count table next to
the old ones and then the version's statistics row, which commits it.
Readers use the newest committed version, an update already merged is
skipped, and a merge interrupted before its commit is simply redone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from topicbayes.operators.counts import count_columns


class CountState:
    def __init__(self, spark: SparkSession, path: str, classes: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.classes = tuple(classes)

    def _stats(self) -> list:
        try:
            return self.spark.read.parquet(f"{self.path}/stats").collect()
        except AnalysisException:
            return []

    def latest(self):
        rows = self._stats()
        return max(rows, key=lambda r: r["version"]) if rows else None

    def merged_updates(self) -> set[str]:
        row = self.latest()
        return set(row["merged"]) if row else set()

    def counts(self) -> DataFrame:
        row = self.latest()
        if row is None:
            raise ValueError(f"no count state at {self.path}")
        return self.spark.read.parquet(f"{self.path}/counts/version={row['version']}")

    def statistics(self) -> tuple[int, list[int]]:
        row = self.latest()
        if row is None:
            raise ValueError(f"no count state at {self.path}")
        return int(row["n_docs"]), [int(row[f"c_{i}"]) for i in range(len(self.classes))]

    def merge(self, update_id: str, counts: DataFrame, n_docs: int, class_docs: Sequence[int]) -> bool:
        """Add an update's counts (per word and class) and document statistics.

        Returns False, changing nothing, when the update was merged before.
        """
        columns = count_columns(self.classes)
        row = self.latest()
        if row is not None and update_id in set(row["merged"]):
            return False
        version = 1 if row is None else row["version"] + 1
        if row is None:
            merged_counts = counts.select("word", *columns)
            total_docs, total_class = n_docs, list(class_docs)
            merged_ids = [update_id]
        else:
            merged_counts = self.counts().select("word", *columns).unionByName(counts.select("word", *columns)) \
                .groupBy("word").agg(*[F.sum(n).cast("long").alias(n) for n in columns])
            old_docs, old_class = self.statistics()
            total_docs = old_docs + n_docs
            total_class = [a + b for a, b in zip(old_class, class_docs)]
            merged_ids = sorted(set(row["merged"]) | {update_id})
        merged_counts.write.mode("overwrite").parquet(f"{self.path}/counts/version={version}")
        stats = self.spark.createDataFrame(
            [(version, total_docs, *total_class, merged_ids)],
            ", ".join(["version int", "n_docs long", *[f"c_{i} long" for i in range(len(self.classes))],
                       "merged array<string>"]),
        )
        stats.write.mode("append").parquet(f"{self.path}/stats")
        return True
