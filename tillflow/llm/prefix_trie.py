"""Find how much conversations have in common from their first turn on.

All conversations form a trie: a node stands for a sequence of first turns, and its members are
the conversations that begin with it.  What members share can be computed, stored or cached once.

Most turns need no look of their own.  Each conversation is cut into blocks of several turns,
and a running digest names everything up to a place in it.  Conversations are first grouped
by the digests at the ends of their blocks.  Where all that pass one such end go on through
the same block, each node inside it has the same members as its end.  Only where they part
within a block are its turns compared one by one.

Sums over the part of the trie below a node need no walk through it.  The smallest conversation
of a node owns it, so each conversation owns the last stretch of its own way, and what lies
below a node is what its members own, less what its owner has above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructField, StructType

from tillflow.session import stage

#: The digest of no turns.
TOP = bytes(16)


def _cut(batches: Iterator[pa.RecordBatch], turns: int) -> Iterator[pa.RecordBatch]:
    """Blocks of turns with the running digest after each, from turns sorted by conversation.

    Only one block is held, however long a conversation is.
    """
    current: object = batches  # no conversation has this id
    depth, start, nodes, chars = 0, TOP, [], []
    out: list[tuple] = []
    schema = None
    for batch in batches:
        schema = batch.schema
        for conversation, said, size in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if conversation != current or len(nodes) == turns:
                if nodes:
                    out.append((current, depth, start, nodes, chars, conversation != current))
                depth, start = (depth + len(nodes), nodes[-1]) if conversation == current else (0, TOP)
                current, nodes, chars = conversation, [], []
            nodes.append(hashlib.blake2b((nodes[-1] if nodes else start) + said, digest_size=16).digest())
            chars.append(size)
        yield _block_rows(out, schema)
        out = []
    if nodes:
        yield _block_rows([(current, depth, start, nodes, chars, True)], schema)


def _block_rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    types = [schema.field(0).type, pa.int64(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.bool_()]
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["id", "depth", "start", "nodes", "chars", "last"])


def _look_up(rows: DataFrame, table: DataFrame, key: str, own: str) -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row for each ``key`` at most.

    Very many rows may share a key; they are spread by their ``own`` value, and the row of the
    table goes to each part that occurs.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = rows.withColumn("_part", F.pmod(F.xxhash64(own), F.lit(parts)))
    return spread.join(spread.select(key, "_part").distinct().join(table, key), [key, "_part"], "left").drop("_part")


def _nodes_of(paths: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """Blocks taken apart into nodes; ``totals`` combine what is known of blocks that share one."""
    inner = F.transform(
        "nodes",
        lambda node, i: F.struct(
            node.alias("node"),
            F.when(i == 0, F.col("start")).otherwise(F.get("nodes", i - 1)).alias("parent"),
            (F.col("depth") + i + 1).alias("depth"),
            F.get("chars", i).alias("chars"),
        ),
    )
    columns = ["node", "parent", "depth", "chars", *totals]
    turns = paths.select("parted", *totals, F.inline(inner)).select("parted", *columns)
    same = [F.first(c).alias(c) for c in ("parent", "depth", "chars")]
    compared = turns.where("parted").groupBy("node").agg(*same, *[total.alias(c) for c, total in totals.items()])
    return turns.where("NOT parted").select(*columns).union(compared.select(*columns))


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", order: tuple[str, ...] = ("turn",), role_col: str = "role", text_col: str = "text", block: int = 4
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and for each conversation the node where it ends.

    ``turns`` has one row for each turn.  NULL comes first in its order, and turns in the same
    place stand by role and text.  A NULL role or text is empty.  Rows without an id are one
    conversation, which comes after all others.  ``conversations`` may name further ones, which
    have no turns.  Without any conversation there are no nodes.  Other columns are not read.

    Nodes: ``node`` (its digest), ``depth``, ``conv_id`` (smallest member), ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children among it and those
    below), ``saved_tokens`` (characters of text that needn't be repeated there if nodes are kept
    once).  Ends: ``conv_id`` and ``node``.
    """
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in (role_col, text_col))
    said = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    keys = [F.struct(*[turns[c] for c in order]).alias("at"), role.alias("role"), F.xxhash64(text).alias("tie")]
    rows = turns.select(turns[id_col].alias("id"), said.alias("said"), F.char_length(text).cast("long").alias("chars"), *keys)
    ordered = rows.repartition("id").sortWithinPartitions("id", "at", "role", "tie", "said").select("id", "said", "chars")
    schema = StructType(
        [StructField("id", turns.schema[id_col].dataType), StructField("depth", LongType()), StructField("start", BinaryType())]
        + [StructField("nodes", ArrayType(BinaryType())), StructField("chars", ArrayType(LongType())), StructField("last", BooleanType())]
    )
    blocks = stage(ordered.mapInArrow(partial(_cut, turns=block), schema).withColumn("end", F.element_at("nodes", -1)), "turn_blocks")
    ends = blocks.where("last").select("id", F.col("end").alias("node"))
    if conversations is not None:
        silent = conversations.select(conversations[id_col].alias("id")).distinct()
        known = ends.select(F.col("id").alias("known"))
        ends = stage(ends.union(silent.join(known, F.col("id").eqNullSafe(F.col("known")), "left_anti").select("id", F.lit(TOP))), "ends")

    alike = [F.first(c).alias(c) for c in ("depth", "start", "nodes", "chars")]
    paths = stage(blocks.groupBy("end").agg(*alike, F.count(F.lit(1)).alias("n_convs"), F.min("id").alias("low")), "paths")
    parting = paths.groupBy("start").agg((F.count(F.lit(1)) > 1).alias("parted"))
    paths = stage(_look_up(paths, parting, "start", "end"), "parted_paths")
    top = ends.groupBy().agg(F.count(F.lit(1)).alias("n_convs"), F.min("id").alias("low")).where("n_convs > 0")
    top = top.select(F.lit(TOP).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("chars"), "n_convs", "low")
    found = stage(top.union(_nodes_of(paths, {"n_convs": F.sum("n_convs"), "low": F.min("low")})), "nodes")

    children = found.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    saved = (F.col("n_convs") - 1) * F.col("chars")
    above = Window.partitionBy("low").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = stage(
        found.join(children, "node", "left").fillna(0, ["n_children"]).withColumns({"saved": saved, "above": F.coalesce(F.sum(saved).over(above), F.lit(0))}), "counted_nodes"
    )
    owned = nodes.groupBy("low").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    sums = {"saved": F.sum("saved"), "leaves": F.sum("leaves")}
    members = blocks.select("id", "end").join(owned, F.col("id").eqNullSafe(F.col("low"))).groupBy("end").agg(*[v.alias(k) for k, v in sums.items()])
    below = _nodes_of(paths.drop("n_convs", "low").join(members, "end", "left").fillna(0, list(sums)), sums).select("node", *sums)
    below = below.union(owned.groupBy().agg(*[v.alias(k) for k, v in sums.items()]).select(F.lit(TOP), *sums))
    parents = nodes.select(F.col("node").alias("parent"), F.col("low").alias("parent_conv_id"))
    result = _look_up(nodes.drop("saved"), parents, "parent", "node").join(below, "node").select(
        "node", "depth", F.col("low").alias("conv_id"), "parent_conv_id", "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), (F.col("saved") - F.col("above")).alias("saved_tokens"),
    )
    return result, ends.select(F.col("id").alias("conv_id"), "node")
