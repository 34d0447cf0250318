"""Where jobs keep reliable intermediate data.

Jobs that cut lineage or write files use the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
private folder of its own; a cluster session without it is a configuration
error, because a machine-local folder would not survive an executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and output files"
        )
    local = tempfile.mkdtemp(prefix="topicbayes-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A path under the work folder that no earlier run has used."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def reliable(df: DataFrame, name: str = "stage", parts: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This cuts the lineage in one job (an RDD checkpoint of an uncached plan
    computes it twice), and the written table survives the loss of any
    executor.  ``parts`` are columns whose values get folders of their own, so
    that a reader of one value opens no other files.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.partitionBy(*parts).parquet(path)
    return spark.read.schema(df.schema).parquet(path) if parts else spark.read.parquet(path)

