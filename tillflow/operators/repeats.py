"""Tell rows whose key may occur again from those whose key surely does not.

Most keys of a table occur once.  Finding the others takes only a hash of each key, so whole
rows need not be moved to meet their like unless there may be any.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The first 20 bits of a key's hash name a word of marks, and the last 6 a mark in it.  So there
# are at most a million words, however many keys repeat; keys that share a mark are only compared
# for nothing.
_WORD = "shiftrightunsigned(_hash, 44)"
_MARK = "cast(_hash & 63 as int)"


def repeat_marks(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Marks of all values of ``keys`` that more than one row has, for :func:`with_may_repeat`."""
    repeated = rows.select(F.xxhash64(*keys).alias("_hash")).groupBy("_hash").count().where("count > 1")
    return repeated.groupBy(F.expr(_WORD).alias("_word")).agg(F.bit_or(F.expr(f"shiftleft(1L, {_MARK})")).alias("_marks"))


def with_may_repeat(rows: DataFrame, keys: Sequence[str], marks: DataFrame) -> DataFrame:
    """``rows`` with ``_may_repeat``: false only where no other row has the same ``keys``."""
    hashed = rows.withColumn("_hash", F.xxhash64(*keys)).withColumn("_word", F.expr(_WORD))
    marked = F.coalesce(F.getbit("_marks", F.expr(_MARK)) == 1, F.lit(False))
    return hashed.join(F.broadcast(marks), "_word", "left").select(*rows.columns, marked.alias("_may_repeat"))
