"""Incremental bronze to silver for order lines.

Arriving raw lines are typed exactly as the batch silver job types them and
appended to a silver lines table partitioned by ``order_date``.  The file
sink commits each micro-batch in its own log, and the source's progress is
in the checkpoint, so after a stop and restart every input row is in the
table exactly once; late lines simply land in their own date folder.  Each
task writes the lines it has read, so a busy day uses as many tasks as it has
files; load large backfills with the batch silver job, which writes fewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.conform import silver_order_items
from tillflow.streaming.sources import raw_line_stream, run_to_end


def silver_line_stream(raw: DataFrame) -> DataFrame:
    return silver_order_items(raw)


def start_line_ingest(
    spark: SparkSession,
    source_dir: str,
    silver_path: str,
    checkpoint: str,
    file_filter: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the ingest query; with ``available_now`` it processes what has
    arrived and stops, otherwise it keeps running."""
    raw = raw_line_stream(spark, source_dir, file_filter, max_files_per_trigger)
    writer = (
        silver_line_stream(raw)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("order_date")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(silver_path)


def ingest_available(
    spark: SparkSession,
    source_dir: str,
    silver_path: str,
    checkpoint: str,
    file_filter: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every arrived file, then return the silver table."""
    run_to_end(
        start_line_ingest(spark, source_dir, silver_path, checkpoint, file_filter, max_files_per_trigger)
    )
    return spark.read.parquet(silver_path)
