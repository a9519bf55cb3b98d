"""Find documents whose texts are equal apart from white space.

The texts are sorted by content, so equal ones become neighbours:

1. Splitters sampled from the start of each normalised text and its hash deal the rows to
   tasks in ranges.  The hash is there because many texts may start alike, and a part of
   the id is the last splitter, so that a text with very many copies is dealt to several
   tasks.
2. Each task sorts its range, on disk where it doesn't fit in memory, and compares every
   normalised text with its neighbour in full.  The best row of each run of equals leads it.
3. Leaders of the same text from different tasks are brought together by SHA-256, one
   narrow row each.  What they find goes back to each part of the copies, so that no key
   holds all copies of a text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.rows import keep_versions, row_version
from tillflow.session import stage

#: Deleted before texts are compared: space, and tab to carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``, with the group of equal texts it belongs to.

    Columns: the id, ``keep_id`` (id of the row that stays), ``group_size``, ``kept``,
    ``text_sha256`` (of the normalised text) and ``version`` (see :mod:`tillflow.llm.rows`).
    The row with the longest original text stays, then the one with the smallest id.

    NULL counts as an empty text, and equals texts of white space alone.  A NULL id comes
    after all others.  Of rows that are equal in id and text one is kept.  Other columns are not read.
    """
    # The copies of one text may fill every task of a shuffle.
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rows = docs.select(
        docs[id_col].alias("id"),
        row_version(docs, id_col, text_col).alias("version"),
        F.char_length(text).alias("chars"),
        F.regexp_replace(text, WHITE_SPACE, "").alias("content"),
        F.pmod(F.xxhash64(docs[id_col]), F.lit(spread)).alias("part"),
    ).withColumns({"start": F.substring("content", 1, 16), "digest": F.xxhash64("content")})
    keys = ["start", "digest", "part"]
    equals = Window.partitionBy(*keys, "content")
    best_first = equals.orderBy(F.desc("chars"), F.asc_nulls_last("id"))
    runs = stage(
        rows.repartitionByRange(*keys).select(
            "id", "version", "chars", "part",
            F.sha2("content", 256).alias("text_sha256"),
            F.row_number().over(best_first).alias("place"),
            F.count(F.lit(1)).over(equals).alias("copies"),
        ),
        "equal_texts",
    )
    order = F.struct((-F.col("chars")).alias("shorter"), F.col("id").isNull().alias("missing"), F.col("id"))
    same = Window.partitionBy("text_sha256")
    groups = runs.where("place = 1").select(
        "text_sha256", "part", F.min(order).over(same)["id"].alias("keep_id"), F.sum("copies").over(same).alias("group_size")
    )
    return runs.join(groups, ["text_sha256", "part"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        ((F.col("place") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
        "version",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    kept = exact_duplicates(docs.select(id_col, text_col), id_col, text_col).where("kept")
    return keep_versions(docs, kept, id_col, text_col)
