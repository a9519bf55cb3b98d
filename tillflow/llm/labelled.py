"""Choosing the labelled rows that a model learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: Column, folds: int, fold: int) -> Column:
    """Whether an id is kept from training: CRC-32 of its text, modulo ``folds``, is ``fold``."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")), F.lit(0)) % folds == fold


def choose_rows(labels: DataFrame, label: str, folds: int, fold: int, limit: int, id_col: str = "doc_id") -> DataFrame:
    """(id, label) of up to ``limit`` labelled rows that aren't held out.

    The rows are those with the smallest hashes of their ids, so the choice is the same on
    every run and for every order of the rows.  Rows without an id or label are not used.
    """
    return (
        labels.where(labels[id_col].isNotNull() & labels[label].isNotNull() & ~held_out(labels[id_col], folds, fold))
        .select(labels[id_col].alias("id"), labels[label].cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(limit)
    )


def training_texts(docs: DataFrame, chosen: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, label) of the chosen rows.  Their number is bounded, so they may be sent to all tasks.

    Of several documents with the same id the one with the smallest text is taken.
    """
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.min("text").alias("text")).select("id", "text", "label")
