"""Totals by key that a stream keeps up to date in a table.

A streaming aggregation gives the new totals of the keys that each micro-batch changes.  They
are written to a folder of their own, which is replaced if the batch runs again after a
restart.  From time to time all current totals are written to one table, so that readers
need that table and the batches since, but not the whole history.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sources.catalog import publish, published


def current_totals(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The latest totals of every key."""
    _, names = published(spark, f"{table}/commits")
    changes = spark.read.parquet(f"{table}/changes")
    if "totals" in names:
        # The folder is named for the last batch that is in it.
        through = int(names["totals"].rsplit("=", 1)[1])
        totals = spark.read.parquet(names["totals"]).withColumn("batch_id", F.lit(through))
        changes = changes.where(F.col("batch_id") > through).unionByName(totals)
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), "batch_id").alias("latest")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col("latest")[v].alias(v) for v in values])


def totals_writer(table: str, keys: Sequence[str], gather_every: int = 50) -> Callable[[DataFrame, int], None]:
    """For ``foreachBatch`` in update mode; all totals are gathered every so many batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/changes/batch_id={batch_id}")
        if batch_id % gather_every == gather_every - 1:
            spark = batch.sparkSession
            version, _ = published(spark, f"{table}/commits")
            path = f"{table}/gathered/{uuid.uuid4().hex}/through={batch_id}"
            current_totals(spark, table, keys).write.parquet(path)
            publish(spark, f"{table}/commits", version, {"totals": path})

    return write
