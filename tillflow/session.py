"""Session settings the library relies on, and where it may write.

* Times are UTC.  Parsing never depends on the session zone, but dates the
  user sees in ``show()`` output and date arithmetic on timestamps do, so the
  session is pinned to UTC.
* Adaptive query execution stays on: it coalesces small shuffle partitions,
  splits skewed ones (one store holds a large share of all lines) and turns
  a shuffle join into a broadcast when a side proves small at run time.
* Jobs that write intermediate or output tables put them under the folder
  the cluster names in ``spark.checkpoint.dir``.  The setting is read from
  the session; a folder of our own is created only when it is unset and the
  session runs in local mode (tests, a laptop).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and keep adaptive execution on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without the
    setting gets a fresh folder of its own, which is then registered as the
    checkpoint folder so ``DataFrame.checkpoint`` works too.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        try:
            root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
        except Exception:
            root = None
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every "
                "executor can reach before running jobs that write"
            )
        root = tempfile.mkdtemp(prefix="tillflow-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    try:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run.

    Nothing is created or deleted here; the caller's writer creates it.
    """
    root = checkpoint_root(spark)
    path = f"{root}/tillflow/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in root:
        os.makedirs(os.path.dirname(path), exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Used where a plan reads the same intermediate table several times (a
    quantile sketch, then the ranks; a model fit, then its scoring), so the
    upstream work runs once.  The data survives the loss of any executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the shared
    checkpoint folder and read it back.

    For line-level data read by several passes: the parsing runs once, and
    each later pass reads only the columns it needs from compressed
    columnar files.  Smaller intermediates use :func:`cut_lineage`.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
