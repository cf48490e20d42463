"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings these jobs are written for.  Adaptive execution re-plans joins at
# run time (broadcasting a side only when its measured size is small, and
# splitting skewed partitions such as a hub user's or a popular venue's).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which on
    a cluster must be storage every executor can reach.  Without the setting, a
    folder in the session's warehouse serves, which is shared in the same way.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared work folder."""
    return f"{work_dir(spark).rstrip('/')}/kith-{name}-{uuid.uuid4().hex}"


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`scratch_path` named and this run has written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Reliable checkpoints survive executor loss (unlike local checkpoints), and
    keep iterative plans from growing with every round.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Rounds:
    """Keeps the state of an iterative job, and only of its latest rounds.

    ``keep`` writes a round's rows as a table in the shared work folder and
    reads them back, so the plan stays short and a lost executor's part is read
    again.  The table of the round before last is deleted, as nothing reads it
    any more; the last round's table stays for the result.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.made = spark, name, []

    def keep(self, df: DataFrame) -> DataFrame:
        path = scratch_path(self.spark, self.name)
        df.write.parquet(path)
        self.made.append(path)
        if len(self.made) > 2:
            discard(self.spark, self.made.pop(0))
        return self.spark.read.schema(df.schema).parquet(path)
