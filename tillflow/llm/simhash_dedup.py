"""Group near-duplicate documents by SimHash fingerprints in BK-trees.

A fingerprint has 64 bits: bit i is set if it is set in over half of the hashes of the
document's word shingles.  Fingerprints that differ in at most ``radius`` bits are linked.

1. Fingerprints are computed where the texts are; equal ones are merged before anything
   else, so copies of a document cost one row.
2. Each fingerprint goes to several shards.  The 64 bits are cut into ``radius + 2``
   blocks; two linked fingerprints agree in two blocks at least, and the bits of each
   pair of blocks name a shard.  So every link lies in some shard, and a shard stays
   small when the corpus grows.
3. Each shard is held as a BK-tree: a child hangs from its parent by their bit distance,
   and a search follows only the edges within the radius of its own distance.  Within
   a shard, links become one row for each fingerprint: its smallest relative there.
4. A shard with more fingerprints than ``shard_limit`` is split again in the same way: the bits
   that its members may still differ in are cut into ``radius + 2`` blocks, and so on until every
   shard fits.
5. Connected components join the shards' groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.rows import keep_versions, parts, row_version
from tillflow.operators.components import components
from tillflow.session import cut_lineage, stage

SEED = 42
#: Fingerprints of a shard that one tree holds; a larger shard is split.
SHARD_LIMIT = 4096
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text: unsigned XXH64 values of its word shingles, A-Z taken as a-z.

    Fewer words than a shingle make one shingle; no word at all gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    span = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - span + 1], ends[span - 1 :]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), _BLOCK):
        bounds = zip(starts[at : at + _BLOCK].tolist(), ends[at : at + _BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in bounds], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, version, fingerprint) for each row; the 64 bits are kept in a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("version"), pa.array(values.view(np.int64))], names=["id", "version", "fingerprint"]
            )

    rows = docs.select(
        docs[id_col].cast("long").alias("id"), row_version(docs, id_col, text_col).alias("version"), docs[text_col].cast("string").alias("text")
    )
    return rows.mapInArrow(run, "id long, version long, fingerprint long")


class BKTree:
    """Whole numbers by bit distance: children are keyed by their distance from the parent."""

    def __init__(self, root: int):
        self.root = root
        self.children: dict[int, dict[int, int]] = {root: {}}

    def add(self, value: int) -> None:
        node = self.root
        while distance := (node ^ value).bit_count():
            edges = self.children[node]
            if distance not in edges:
                edges[distance] = value
                self.children[value] = {}
                return
            node = edges[distance]

    def within(self, value: int, radius: int) -> list[int]:
        found, ahead = [], [self.root]
        while ahead:
            node = ahead.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            edges = self.children[node]
            if edges:
                ahead.extend(edges[d] for d in range(distance - radius, distance + radius + 1) if d in edges)
        return found


def _relatives(values: list[int], radius: int) -> list[tuple[int, int]]:
    """(value, smallest value of its group) for values that have a relative in the list."""
    tree, parent = BKTree(values[0]), {values[0]: values[0]}

    def top(value: int) -> int:
        while parent[value] != value:
            parent[value] = parent[parent[value]]
            value = parent[value]
        return value

    for value in values[1:]:
        parent[value] = value
        for other in tree.within(value, radius):
            a, b = top(value), top(other)
            parent[max(a, b)] = min(a, b)
        tree.add(value)
    return [(v, r) for v in values if (r := top(v)) != v]


@cache
def _narrower(fixed: int, blocks: int) -> list[int]:
    """Masks that fix two more blocks of bits each, of the ``blocks`` that the free bits are cut into."""
    free = [1 << i for i in range(64) if not fixed >> i & 1]
    cut = [sum(free[len(free) * i // blocks : len(free) * (i + 1) // blocks]) for i in range(blocks)]
    return [fixed | a | b for a, b in combinations(cut, 2)]


def _file(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Reads (fixed, fingerprint), and files each fingerprint under every narrower mask."""
    for batch in batches:
        fixed, values = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        masks, own = np.unique(fixed, return_inverse=True)
        narrower = np.array([_narrower(m, radius + 2) for m in masks.view(np.uint64).tolist()], np.uint64).view(np.int64)
        for narrow in narrower.T:
            columns = [narrow[own], values & narrow[own], values]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["fixed", "shared", "fingerprint"])


def _search(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Reads (fixed, shared, fingerprint) sorted by shard, and holds one shard at a time."""

    def table(links: list[tuple[int, int]]) -> pa.RecordBatch:
        ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    held = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([held, [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]], axis=1)
        cuts = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(0)) + 1
        starts, ends = np.append(0, cuts)[:-1], cuts
        several = np.flatnonzero(ends - starts > 1)
        yield table([link for i in several for link in _relatives(rows[2, starts[i] : ends[i]].view(np.uint64).tolist(), radius)])
        held = rows[:, cuts[-1] :] if len(cuts) else rows
    if held.shape[1] > 1:
        yield table(_relatives(held[2].view(np.uint64).tolist(), radius))


def _links(values: DataFrame, radius: int, shard_limit: int) -> DataFrame:
    """(a, b): each fingerprint with the smallest relative it has in a shard.

    ``values`` holds distinct fingerprints.  Two that differ in at most ``radius`` of the free
    bits agree in two of their ``radius + 2`` blocks, so each split keeps every link in some shard.
    A shard with fewer free bits than blocks has less than 2 ** (radius + 2) members.
    """
    shard, links = ["fixed", "shared"], None
    ahead = values.select(F.lit(0).cast("long").alias("fixed"), "fingerprint")
    while True:
        filed = stage(ahead.mapInArrow(lambda batches: _file(batches, radius), "fixed long, shared long, fingerprint long"), "filed_fingerprints")
        if links is not None:
            filed = filed.distinct()  # a shard within several crowded ones
        splits = F.bit_count("fixed") <= 64 - (radius + 2)
        crowded = cut_lineage(filed.groupBy(*shard).count().where((F.col("count") > shard_limit) & splits).select(*shard))
        last = crowded.isEmpty()
        fits = filed if last else filed.join(crowded, shard, "left_anti")
        sorted_shards = fits.select(*shard, "fingerprint").repartition(*shard).sortWithinPartitions(*shard)
        found = stage(sorted_shards.mapInArrow(lambda batches: _search(batches, radius), "a long, b long"), "near_fingerprints")
        links = found if links is None else links.union(found)
        if last:
            return links
        ahead = filed.join(crowded, shard, "left_semi").select("fixed", "fingerprint")


def _rooted(prints: DataFrame, radius: int, shard_limit: int) -> DataFrame:
    """(fingerprint, ``first``, ``root``): its first row by id and version, and the name of its group.

    Rows without an id come after all others.
    """
    row = F.struct(F.col("id").isNull().alias("missing"), "id", "version")
    distinct = prints.groupBy("fingerprint").agg(F.min(row).alias("first"))

    links = _links(distinct.select("fingerprint"), radius, shard_limit)
    roots = distinct.join(components(links).withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return roots.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
    shard_limit: int = SHARD_LIMIT,
) -> DataFrame:
    """One row for each row of ``docs``: id, ``fingerprint`` (16 hex digits), ``component_id``, ``version``.

    ``component_id`` is the smallest id that can be reached over links, the row's own
    included.  NULL, empty and blank texts have fingerprint zero and are linked like any
    other.  NULL ids are grouped, but never name a group: a group without any id has NULL.
    Repeated rows and ids each get their row.  Other columns are not read.
    """
    prints = stage(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    roots = _rooted(prints, radius, shard_limit)
    names = roots.groupBy("root").agg(F.min("first")["id"].alias("component_id"))
    named = roots.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "version",
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row of ``docs`` for each group, with all its columns.

    It is the one with the smallest id.  Where rows share that id, or none has one, a hash of
    id and text decides.
    """
    prints = stage(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    kept = _rooted(prints, radius, SHARD_LIMIT).groupBy("root").agg(F.min("first")["version"].alias("version"))
    return keep_versions(docs, kept, id_col, text_col)
