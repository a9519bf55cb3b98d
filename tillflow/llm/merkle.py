"""A manifest of a dataset by which any single row can be checked against one digest.

Each row has a digest, its leaf.  The leaves of a group stand in the order of their ids, and
every two consecutive nodes become one on the next level, up to the group's root; a last node
without a partner is hashed alone.  The roots of the groups become the root of the dataset
in the same way.  A row's proof lists the partners met on the way up: folding it with the row
as it is found now gives the root only if the row has not changed.

Proofs are put together by pointer jumping.  At first each node knows its own partner, one
step towards the root.  A join of the nodes with themselves, each with the node that its
steps lead to, doubles the length of all proofs, so that few joins serve any number of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.numbering import number_within
from tillflow.session import stage

#: Levels that one task builds over its block of leaves.
LEVELS = 10
#: Nodes are sent to all tasks up to this size, and shuffled beyond it.
BROADCAST_BYTES = 8 << 20

_STEPS = "array<struct<left: boolean, partner: binary>>"
_NODES = pa.schema([("tree", pa.string()), ("level", pa.int32()), ("place", pa.int64()), ("left", pa.bool_()), ("partner", pa.binary()), ("top", pa.binary())])


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row in hexadecimal digits: of each value its length in bytes, a colon and the
    value as text, or a dash for NULL, so that no two rows are written alike."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digits(value: Column) -> Column:
    return F.lower(F.hex(value))


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its proof lead to."""

    def up(node: Column, step: Column) -> Column:
        partner = F.coalesce(_digits(step["partner"]), F.lit(""))
        return F.sha2(F.when(step["left"], F.concat(partner, node)).otherwise(F.concat(node, partner)), 256)

    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, up)


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of the partners in a proof, from the leaf up."""
    partners = F.transform(proof, lambda step: F.coalesce(_digits(step["partner"]), F.lit("")))
    return F.sha2(F.array_join(partners, ""), 256)


def _block_nodes(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """The nodes over each block of leaves, with their partners, and the node at its top."""
    for batch in batches:
        for row in batch.to_pylist():
            tree, block, places = row["tree"], row["block"], row["places"]
            nodes = [leaf["leaf"].hex() for leaf in row["leaves"]]
            found: list[list] = [[], [], [], []]
            level = 0
            while level < levels and places > 1:
                first = block << (levels - level)
                for at in range(len(nodes)):
                    partner = at ^ 1
                    for column, value in zip(found, (row["level"] + level, first + at, at % 2 == 1, bytes.fromhex(nodes[partner]) if partner < len(nodes) else None)):
                        column.append(value)
                nodes = [hashlib.sha256("".join(nodes[at : at + 2]).encode()).hexdigest() for at in range(0, len(nodes), 2)]
                places, level = (places + 1) // 2, level + 1
            n = len(found[0])
            columns = [[tree] * (n + 1), found[0] + [row["level"] + level], found[1] + [block], found[2] + [None], found[3] + [None], [None] * n + [bytes.fromhex(nodes[0])]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _NODES)], schema=_NODES)


def _build(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From (tree, place, places, leaf): the nodes with one step each, and the root of each tree."""
    level, nodes, roots = 0, None, None
    while True:
        blocks = leaves.groupBy("tree", F.shiftright("place", LEVELS).alias("block"), "places", F.lit(level).alias("level")).agg(
            F.sort_array(F.collect_list(F.struct("place", "leaf"))).alias("leaves")
        )
        built = stage(blocks.mapInArrow(partial(_block_nodes, levels=LEVELS), "tree string, level int, place long, left boolean, partner binary, top binary"), "tree_nodes")
        steps = built.where("top IS NULL").select("tree", "level", "place", F.array(F.struct("left", "partner")).cast(_STEPS).alias("steps"))
        tops = built.where("top IS NOT NULL").join(leaves.select("tree", "places").distinct(), "tree")
        done = tops.where(F.col("places") <= 1 << LEVELS).select("tree", F.col("top").alias("root"))
        nodes, roots = (nodes.union(steps), roots.union(done)) if nodes else (steps, done)
        leaves = stage(
            tops.where(F.col("places") > 1 << LEVELS).select("tree", "place", F.ceil(F.col("places") / (1 << LEVELS)).alias("places"), F.col("top").alias("leaf")),
            "block_tops",
        )
        if leaves.isEmpty():
            return nodes, roots
        level += LEVELS


def _prove(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The steps from each place of a tree to its root, and the roots."""
    nodes, roots = _build(leaves)
    height = nodes.agg(F.max("level")).first()[0]
    span = 1
    while height is not None and span <= height:
        # Only nodes on every 2nd, 4th, 8th ... level are still walked through.
        upper = nodes.where(F.col("level") % (2 * span) == span).select(
            F.col("tree").alias("upper_tree"), (F.col("level") - span).alias("lower"), F.col("place").alias("upper_place"), F.col("steps").alias("more")
        )
        if upper.count() * (64 * span + 64) <= BROADCAST_BYTES:
            upper = F.broadcast(upper)
        met = (F.col("tree") == F.col("upper_tree")) & (F.col("level") == F.col("lower")) & (F.shiftright("place", span) == F.col("upper_place"))
        joined = nodes.where(F.col("level") % (2 * span) == 0).join(upper, met, "left")
        nodes = stage(joined.select("tree", "level", "place", F.concat("steps", F.coalesce("more", F.array().cast(_STEPS))).alias("steps")), "proofs")
        span *= 2
    return nodes.select("tree", "place", "steps"), roots


def merkle_proofs(docs: DataFrame, columns: Sequence[str], id_col: str, group_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row for each row of ``docs``: the ``keep`` columns, ``leaf``, ``proof``, ``subroot`` (of its group) and ``root``.

    ``columns`` are those that the leaf covers.  Leaves stand by id within a group, and
    groups by their name in bytes, NULL first in both.  Rows with the same id stand in the order
    of their leaves; rows that are equal in all covered columns have one leaf each.  Other
    columns are not read.  An empty table has no rows and no root.  Digests are hexadecimal.
    """
    named = F.coalesce(F.concat(F.lit("="), docs[group_col].cast("string")), F.lit(""))
    leaf = F.unhex(leaf_digest(*[docs[c] for c in columns]))
    rows = docs.select(F.struct(F.lit(0), *[docs[c] for c in keep]).alias("row"), named.alias("tree"), docs[id_col].alias("id"), leaf.alias("leaf"))
    leaves = number_within(rows, ["tree"], ["id", "leaf"]).drop("id")
    steps, roots = _prove(leaves)
    subroots = number_within(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("leaf")), ["tree"], ["name"])
    over, top = _prove(subroots)
    groups = stage(
        subroots.join(over, ["tree", "place"], "left").join(top, "tree").select(
            F.col("name").alias("tree"), F.col("leaf").alias("subroot"), F.coalesce("steps", F.array().cast(_STEPS)).alias("over"), "root"
        ),
        "groups",
    )
    return leaves.join(steps, ["tree", "place"], "left").join(groups, "tree").select(
        *[F.col("row").getField(c).alias(c) for c in keep],
        _digits(F.col("leaf")).alias("leaf"),
        F.concat(F.coalesce("steps", F.array().cast(_STEPS)), "over").alias("proof"),
        _digits(F.col("subroot")).alias("subroot"),
        _digits(F.col("root")).alias("root"),
    )
