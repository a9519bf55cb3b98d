"""Telling rows apart when ids may repeat or be missing, keeping chosen rows, and taking few at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def parts(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches in shorter pieces, so that a task holds the results of few rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def row_version(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """The same value for rows with the same id and text, NULLs included."""
    return F.xxhash64(docs[id_col], docs[text_col], docs[id_col].isNull(), docs[text_col].isNull())


def keep_versions(docs: DataFrame, kept: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` whose version stands in ``kept.version``, each version once.

    The text is shuffled once, by version; a version has as many rows as the table repeats
    that very row.
    """
    name = "version"
    while name in docs.columns:
        name += "_"
    versions = kept.select(F.col("version").alias(name))
    matched = docs.withColumn(name, row_version(docs, id_col, text_col)).join(versions, name, "left_semi")
    place = name + "place"
    once = matched.withColumn(place, F.row_number().over(Window.partitionBy(name).orderBy(name)))
    return once.where(F.col(place) == 1).select(*[F.col(f"`{c}`") for c in docs.columns])
