"""One spelling for each brand, category and menu item.

Tills write the same name with other capitals or more spaces, and reports then split it.  The
spelling that most lines have becomes the standard one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAMES = ("brand", "category", "item_name")


def replaced_spellings(lines: DataFrame, columns: Sequence[str] = NAMES) -> DataFrame:
    """(column, spelling, standard, lines): every spelling that gives way to another, and how many lines have it.

    Spellings of one name are equal in lower case and with each run of spaces as one.  Accents and
    punctuation matter.  Of equally frequent spellings the first in code-point order is the standard.
    """
    written = lines.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("spelling")) for c in columns])).alias("w")).select("w.*")
    counts = written.where("spelling IS NOT NULL").groupBy("column", "spelling").agg(F.count(F.lit(1)).alias("lines"))
    named = counts.withColumn("name", F.regexp_replace(F.lower("spelling"), " +", " "))
    standard = named.groupBy("column", "name").agg(F.min(F.struct(-F.col("lines"), "spelling"))["spelling"].alias("standard"))
    return named.join(standard, ["column", "name"]).where("spelling != standard").select("column", "spelling", "standard", "lines")


def standardize_names(lines: DataFrame, replaced: DataFrame, columns: Sequence[str] = NAMES) -> DataFrame:
    """``lines`` with the standard spelling in each of ``columns``; nothing else changes, and NULL stays NULL."""

    def renamed(rows: DataFrame, column: str) -> DataFrame:
        own = replaced.where(F.col("column") == column).select(F.col("spelling").alias("_spelling"), F.col("standard").alias("_standard"))
        joined = rows.join(own, rows[column] == own["_spelling"], "left")
        return joined.withColumn(column, F.coalesce("_standard", column)).drop("_spelling", "_standard")

    return reduce(renamed, columns, lines).select(*lines.columns)
