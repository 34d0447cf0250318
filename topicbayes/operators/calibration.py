"""How likely a prediction is right, learned from predictions that were checked.

The larger a prediction's margin, the more likely it should be right.  Of all functions of the
margin that never fall, isotonic regression finds the one closest to the checked cases.  It is
constant on pools of neighbouring margins.  Each task pools its own range of margins; pools of
all ranges are few, and are pooled once more on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POOL = "start double, right long, n long"


def pooled(groups: Iterable[tuple[float, int, int]]) -> list[tuple[float, int, int]]:
    """Joins neighbouring groups until their shares of right cases rise.

    A group has its smallest margin, its right cases and all its cases; groups come by ascending margin.
    """
    pools: list[tuple[float, int, int]] = []
    for start, right, n in groups:
        while pools and pools[-1][1] * n >= right * pools[-1][2]:
            before = pools.pop()
            start, right, n = before[0], before[1] + right, before[2] + n
        pools.append((start, right, n))
    return pools


def learn_steps(checked: DataFrame) -> list[tuple[float, float]]:
    """The steps of the confidence as (smallest margin, confidence), from ``margin`` and the boolean ``right`` of checked cases."""

    def pool_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pools: list[tuple[float, int, int]] = []
        for batch in batches:
            pools = pooled([*pools, *zip(*(batch[c].to_pylist() for c in ("start", "right", "n")), strict=True)])
        columns = zip(*pools, strict=True) if pools else ((), (), ())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.float64(), pa.int64(), pa.int64()), strict=True)], names=["start", "right", "n"])

    per_margin = checked.groupBy(F.col("margin").alias("start")).agg(F.count_if("right").alias("right"), F.count("*").alias("n"))
    ranges = per_margin.repartitionByRange("start").sortWithinPartitions("start").mapInArrow(pool_range, POOL)
    return [(start, right / n) for start, right, n in pooled(sorted(map(tuple, ranges.collect())))]


def add_confidence(predictions: DataFrame, steps: list[tuple[float, float]]) -> DataFrame:
    """Adds the ``confidence`` of each row's ``margin``; below the first step it is that of the first, without steps NULL."""
    if not steps:
        return predictions.withColumn("confidence", F.lit(None).cast("double"))
    starts, values = (np.array(column) for column in zip(*steps, strict=True))

    @F.arrow_udf("double")
    def confidence(margin: pa.Array) -> pa.Array:
        return pa.array(values[np.maximum(np.searchsorted(starts, np.asarray(margin), "right") - 1, 0)])

    return predictions.withColumn("confidence", confidence("margin"))
