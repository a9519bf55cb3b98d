"""Names for tables that change as a whole.

A catalog folder records which path each name stands for.  A job writes its tables to new
paths first and then records them all in one commit, a single small file, so a reader sees
either all of a job's tables or none of them.  Tables of earlier commits are left where they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEMA = "version long, attempt string, committed_at timestamp, name string, path string"


def _commits(spark: SparkSession, folder: str) -> DataFrame:
    try:
        rows = spark.read.schema(_SCHEMA).parquet(folder)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], _SCHEMA)
    # Of two jobs that started from the same version, only the one that committed first counts.
    first = rows.groupBy("version").agg(F.min(F.struct("committed_at", "attempt"))["attempt"].alias("attempt"))
    return rows.join(first, ["version", "attempt"])


def published(spark: SparkSession, folder: str) -> tuple[int, dict[str, str]]:
    """The number of the last commit (0 before the first one), and the path of each name.

    The names of a catalog are few: tables, or the dates of a table.
    """
    latest = _commits(spark, folder).groupBy("name").agg(F.max(F.struct("version", "path")).alias("last"))
    rows = latest.select("name", "last.version", "last.path").collect()
    return max((r.version for r in rows), default=0), {r.name: r.path for r in rows if r.path is not None}


def publish(spark: SparkSession, folder: str, after: int, paths: Mapping[str, str | None]) -> bool:
    """Let names stand for new paths (None: for nothing), all at once; other names stay.

    ``after`` is the version that the caller's work is based on.  Returns False, and changes
    nothing, if another job has committed since: the work must then be done again.
    """
    attempt = uuid.uuid4().hex
    rows = spark.createDataFrame([(after + 1, attempt, name, path) for name, path in paths.items()], "version long, attempt string, name string, path string")
    stamped = rows.withColumn("committed_at", F.current_timestamp()).select("version", "attempt", "committed_at", "name", "path")
    stamped.coalesce(1).write.mode("append").parquet(folder)
    return not _commits(spark, folder).where((F.col("version") == after + 1) & (F.col("attempt") == attempt)).isEmpty()
