"""Sinks that report what they wrote.

Each writer counts the rows it writes with ``DataFrame.observe``, so the
count comes from the write itself rather than from a second pass over the
data, and returns it for the job's manifest.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "tbl string, rows bigint"


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _rows(obs: Observation) -> int:
    return int(obs.get.get("rows", 0))


def overwrite_parquet(df: DataFrame, path: str) -> int:
    """Replace the table at ``path`` with ``df``; a rerun gives the same table."""
    counted, obs = _observed(df)
    counted.write.mode("overwrite").parquet(path)
    return _rows(obs)


def _rebalanced(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Cluster rows by the partition columns for a partitioned write.

    The rebalance hint shuffles on ``by`` and lets adaptive execution split a
    partition value that is too large for one task and merge small ones, so
    each folder gets few, reasonably sized files.  Unlike range partitioning
    it needs no sampling pass over the input.
    """
    return df.hint("rebalance", *by)


def overwrite_partitioned(
    df: DataFrame, path: str, by: Sequence[str], max_records_per_file: int = 5_000_000, gathered: bool = False
) -> int:
    """Replace the table at ``path``, one folder per value of ``by`` (NULL in
    the default partition).  Rows that are ``gathered`` by these values already
    are written from where they are."""
    counted, obs = _observed(df if gathered else _rebalanced(df, by))
    (
        counted.write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*by)
        .parquet(path)
    )
    return _rows(obs)


def replace_partitions(df: DataFrame, path: str, by: Sequence[str]) -> int:
    """Overwrite only the partitions of ``path`` that ``df`` has rows for;
    every other partition is left as it is."""
    counted, obs = _observed(_rebalanced(df, by))
    (
        counted.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )
    return _rows(obs)


def append_parquet(df: DataFrame, path: str) -> int:
    """Append ``df`` to the table at ``path``, creating it when absent.
    A second run appends the same rows again."""
    counted, obs = _observed(df)
    counted.write.mode("append").parquet(path)
    return _rows(obs)


def manifest(spark: SparkSession, rows: Sequence[tuple[str, int]]) -> DataFrame:
    """A small ``(tbl, rows)`` table of what a job wrote, in job order."""
    return spark.createDataFrame([(t, int(n)) for t, n in rows], MANIFEST_SCHEMA)
