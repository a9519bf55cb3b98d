"""Manifests against trees built in plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tillflow.llm import merkle
from tillflow.llm.merkle import fold, leaf_digest, merkle_proofs, proof_digest

COLUMNS = ["id", "lang", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The root, and for each leaf the partners on its way."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, place in zip(ways, at):
            way.extend(nodes[place ^ 1 : (place ^ 1) + 1])
        nodes = [sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        at = [place // 2 for place in at]
    return nodes[0], ways


def brute_force(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[b"" if row[1] is None else b"=" + row[1].encode()].append((row[0] is not None, row[0] or 0, row_digest(row)))
    trees = [climb([leaf for *_, leaf in sorted(groups[name])]) for name in sorted(groups)]
    root, over = climb([subroot for subroot, _ in trees])
    return sorted(
        (leaf, subroot, root, sha("".join(way + top)))
        for name, (subroot, ways), top in zip(sorted(groups), trees, over)
        for (*_, leaf), way in zip(sorted(groups[name]), ways)
    )


def proofs(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "id long, lang string, text string, leaf string, place int").repartition(3)
    return merkle_proofs(docs, COLUMNS, "id", "lang", ["id", "text", "place"])


@pytest.mark.parametrize("levels,shuffled", [(10, False), (2, True)])
def test_trees_of_many_sizes(spark, monkeypatch, levels, shuffled):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    if shuffled:
        monkeypatch.setattr(merkle, "BROADCAST_BYTES", 0)
    rng = random.Random(5)
    sizes = {"": 1, "a": 2, "é": 3, "z": 33, None: 7, "one": 1}
    rows = [(i * 10 + rng.randrange(9), lang, "word " * rng.randrange(4)) for lang, n in sizes.items() for i in range(n)]
    rows += [(None, "a", "no id"), (None, "a", None), (4, "z", "same"), (4, "z", "same"), (4, "z", "other"), (5, "long", "long text " * 50_000)]
    found = proofs(spark, rows).select("leaf", "subroot", "root", proof_digest("proof"), fold("leaf", "proof").alias("folded")).collect()
    assert sorted(tuple(r)[:4] for r in found) == brute_force(rows)
    assert all(r.folded == r.root for r in found)


def test_a_changed_row_is_found(spark):
    rows = [(i, "en" if i % 3 else None, f"text {i}") for i in range(40)]
    now = leaf_digest("id", F.when(F.col("id") % 3 != 0, F.lit("en")), F.when(F.col("id") == 7, F.lit("changed")).otherwise(F.col("text")))
    found = proofs(spark, rows).select("id", (fold(now, "proof") == F.col("root")).alias("same")).collect()
    assert len(found) == 40 and [r.id for r in found if not r.same] == [7]


def test_one_row_and_none(spark):
    (alone,) = proofs(spark, [(1, "en", "a")]).collect()
    assert alone.leaf == alone.subroot == alone.root and alone.proof == []
    assert proofs(spark, []).collect() == []
