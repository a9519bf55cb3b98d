"""Drop re-sent order lines as they arrive, keeping the first copy.

For each (order_id, line_id) with both parts present only the first
arriving row passes; later rows with that key, exact repeats or
corrections, are dropped.  Rows with a NULL key part all pass.

Spark's built-in streaming ``dropDuplicates`` remembers keys but, inside one
micro-batch, keeps whichever copy a task happens to see first after the
shuffle, and a stream cannot be sorted before it.  So the stream is a
streaming aggregation instead, entirely in the JVM: per key the state store
keeps the earliest-arriving row (the minimum of a struct led by the arrival
position: file time, file path, row index) and the micro-batch times at
which the key was first and last seen.  Each micro-batch emits the keys it
touched; a key whose first and last sightings are this batch is new, and
only those rows are written.  A row with a NULL key part gets its arrival
position as its key, so each passes once.

Each batch's new rows go to ``<out>/batch_id=<n>``, replaced if the batch is
replayed after a restart, so writes are idempotent; :func:`passed_rows`
reads them back (should two batches ever share a timestamp, the reader still
keeps one row per key, the earliest batch's).

The state holds the first row of every key ever seen.  At large volume, run
the session with the RocksDB state store provider so it lives on each
executor's local disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.conform import silver_order_items
from tillflow.streaming.sources import ARRIVAL_COLUMNS, raw_line_stream, run_to_end

DEDUP_COLUMNS = ("order_id", "line_id", "customer_id", "brand", "price", "qty", "order_ts", "order_date")


def first_arrivals(raw: DataFrame) -> DataFrame:
    """Per key: the first-arriving row and when the key was first and last
    seen (micro-batch times).  Run in update output mode."""
    typed = silver_order_items(raw, keep=ARRIVAL_COLUMNS).select(
        *DEDUP_COLUMNS, *ARRIVAL_COLUMNS, F.current_timestamp().alias("_seen_at")
    )
    full = F.col("order_id").isNotNull() & F.col("line_id").isNotNull()
    key = [
        F.when(full, F.col("order_id")).alias("_k_order"),
        F.when(full, F.col("line_id")).alias("_k_line"),
        F.when(~full, F.col("_arrival_file")).alias("_k_file"),
        F.when(~full, F.col("_arrival_row")).alias("_k_row"),
    ]
    return typed.groupBy(*key).agg(
        F.min(F.struct(*ARRIVAL_COLUMNS, *DEDUP_COLUMNS)).alias("first"),
        F.min("_seen_at").alias("first_seen"),
        F.max("_seen_at").alias("last_seen"),
    )


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _write_new(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first_seen") == F.col("last_seen"))
        rows = new.select(*[F.col(f"first.{c}").alias(c) for c in DEDUP_COLUMNS])
        rows.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return write


def passed_rows(spark: SparkSession, out_path: str) -> DataFrame:
    """Every row the stream has passed so far."""
    written = spark.read.parquet(out_path)
    full = F.col("order_id").isNotNull() & F.col("line_id").isNotNull()
    keyed = (
        written.where(full)
        .groupBy("order_id", "line_id")
        .agg(F.min(F.struct("batch_id", *DEDUP_COLUMNS)).alias("r"))
        .select(*[F.col(f"r.{c}").alias(c) for c in DEDUP_COLUMNS])
    )
    return keyed.unionByName(written.where(~full).select(*DEDUP_COLUMNS))


def start_line_dedup(
    spark: SparkSession,
    source_dir: str,
    out_path: str,
    checkpoint: str,
    file_filter: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    raw = raw_line_stream(spark, source_dir, file_filter, max_files_per_trigger)
    writer = (
        first_arrivals(raw)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_new(out_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # Every key is remembered for good, so state belongs on disk and not in an executor's heap.
    # A query takes the setting over when it starts.
    before = spark.conf.get(STATE_STORE_KEY)
    spark.conf.set(STATE_STORE_KEY, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE_KEY, before)


def run_line_dedup(
    spark: SparkSession,
    source_dir: str,
    out_path: str,
    checkpoint: str,
    file_filter: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every arrived file, then return the passed rows."""
    run_to_end(start_line_dedup(spark, source_dir, out_path, checkpoint, file_filter, max_files_per_trigger))
    return passed_rows(spark, out_path)
