"""Bounded training samples for classifiers that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stratified(labelled: DataFrame, label: str, key: Column, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, picked by a hash of ``key``; rows without a label never.

    The choice depends on the rows alone, so a rerun task picks the same ones.
    """
    labelled = labelled.where(F.col(label).isNotNull())
    counts = {row[label]: row["count"] for row in labelled.groupBy(label).count().collect()}
    chosen = F.lit(False)
    for value, count in sorted(counts.items()):
        share = min(1.0, per_label / count)
        chosen = chosen | ((F.col(label) == value) & (F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)) + (share == 1.0)))
    return labelled.where(chosen)
