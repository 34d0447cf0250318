"""Keyed tables that are merged into batch by batch.

A merge writes the batch's rows into a folder of their own, named by the
batch key, and then records the key in a commit log.  A batch whose key is
in the log is skipped, so replaying a batch (after a restart, say) changes
nothing; a batch that failed before its commit is rewritten from scratch on
the next attempt, and readers never see it.  The current table keeps, per
key, the committed row that ranks highest: the newest revision for
predictions, the latest batch for running totals.  A merge costs the size of
the batch, not of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from topicbayes.session import reliable

BATCH_COLUMN = "merge_batch"


def utc_day(timestamp: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], rank: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.rank = list(rank)

    @property
    def _data(self) -> str:
        return f"{self.path}/data"

    @property
    def _commits(self) -> str:
        return f"{self.path}/commits"

    def _commit_log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self._commits)
        except AnalysisException:
            return None

    def _committed(self, batch_keys: Sequence[str]) -> set[str]:
        """Those of ``batch_keys`` that were merged before."""
        log = self._commit_log()
        if log is None or not batch_keys:
            return set()
        return {r[0] for r in log.where(F.col(BATCH_COLUMN).isin(list(batch_keys))).distinct().collect()}

    def _commit(self, batch_keys: Sequence[str]) -> None:
        rows = [(k,) for k in batch_keys]
        if rows:
            self.spark.createDataFrame(rows, f"{BATCH_COLUMN} string").coalesce(1).write.mode("append").parquet(
                self._commits
            )

    def merge(self, rows: DataFrame, batch_key: str | int) -> bool:
        """Merge one batch; returns False when the batch was merged before."""
        key = str(batch_key)
        if self._committed([key]):
            return False
        rows.write.mode("overwrite").parquet(f"{self._data}/{BATCH_COLUMN}={key}")
        self._commit([key])
        return True

    def merge_batches(self, rows: DataFrame, batch: Column) -> list[str]:
        """Merge many batches in one write, each under its own key; committed ones are skipped.

        Only the batches among ``rows`` are written and committed.  One that an
        earlier failure left half-written is rewritten whole when its rows
        come again, and stays invisible until then.
        """
        tagged = reliable(rows.withColumn(BATCH_COLUMN, batch.cast("string")), "merge")
        keys = [r[0] for r in tagged.select(BATCH_COLUMN).distinct().collect()]
        written = sorted(set(keys) - self._committed(keys))
        if written:
            (tagged.where(F.col(BATCH_COLUMN).isin(written)).repartition(BATCH_COLUMN)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BATCH_COLUMN).parquet(self._data))
            self._commit(written)
        return written

    def committed_rows(self) -> DataFrame:
        """Every row of every committed batch, with its batch key."""
        log = self._commit_log()
        if log is None:
            raise ValueError(f"nothing has been merged into {self.path}")
        data = self.spark.read.parquet(self._data).withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("string"))
        return data.join(log.select(BATCH_COLUMN).distinct(), BATCH_COLUMN, "left_semi")

    def current(self, columns: Sequence[str]) -> DataFrame:
        """One row per key: the highest-ranking committed row."""
        committed = self.committed_rows()
        values = [c for c in columns if c not in self.keys]
        ranked = committed.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.struct(*self.rank)).alias("_row")
        )
        return ranked.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*columns)
