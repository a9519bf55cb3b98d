"""Order lines read as a stream of arriving files.

A landing folder receives files of raw order lines over time.  The file
source tracks which files it has read in the query's checkpoint, so a
restarted query resumes exactly where it stopped.  Each row carries its
arrival position (file modification time, file path, row index within the
file), which is the order the till sent the lines in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sources.raw import RAW_LINE_SCHEMA

ARRIVAL_COLUMNS = ("_arrival_time", "_arrival_file", "_arrival_row")


def raw_line_stream(
    spark: SparkSession,
    source_dir: str,
    file_filter: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw order lines from the Parquet files arriving in ``source_dir``.

    ``file_filter`` is a glob on file names (for a folder holding other
    files too); ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(RAW_LINE_SCHEMA)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir).select(
        *RAW_LINE_SCHEMA.fieldNames(),
        F.col("_metadata.file_modification_time").alias("_arrival_time"),
        F.col("_metadata.file_path").alias("_arrival_file"),
        F.col("_metadata.row_index").alias("_arrival_row"),
    )


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
