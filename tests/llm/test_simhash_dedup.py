"""Fingerprints and their groups against direct computation over all pairs."""

import random
import re

import xxhash

from tillflow.llm.simhash_dedup import BKTree, drop_near_duplicates, fingerprint, near_duplicate_groups
from tillflow.operators.components import components

SCHEMA = "doc_id long, text string, fingerprint string, root int"


def slow_fingerprint(text, span=3):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [w for w in re.split("[\x20\x09-\x0d]+", lower) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + span]) for i in range(max(1, len(words) - span + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def smallest_reachable(prints, radius=2):
    """prints: (id, fingerprint); the smallest id that links lead to, for each."""
    name = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= radius and name[j] < name[i]:
                    name[i], changed = name[j], True
    return name


def table(spark, rows, parts=3):
    return spark.createDataFrame([(d, t, "other", 1) for d, t in rows], SCHEMA).repartition(parts)


def near_texts(count):
    """Long texts made up for the test, some with a few words changed."""
    rng = random.Random(11)
    rows = []
    for i in range(count):
        if rows and rng.random() < 0.6:
            words = rng.choice(rows)[1].split()
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = f"New{rng.randrange(99)}"
        else:
            words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice((2, 80, 400)))]
        rows.append((i, " ".join(words)))
    return rows


def test_groups_equal_all_pairs(spark):
    rows = near_texts(250) + [(1000, None), (1001, ""), (1002, " \n"), (1003, "One two THREE"), (1004, "one two three")]
    prints = [(i, slow_fingerprint(t)) for i, t in rows]
    expected = smallest_reachable(prints)
    for limit in (4096, 1):  # with the limit of 1 every shared shard is crowded
        found = near_duplicate_groups(table(spark, rows), shard_limit=limit).collect()
        assert {r.doc_id: r.component_id for r in found} == expected
        assert {r.doc_id: r.fingerprint for r in found} == {i: f"{p:016x}" for i, p in prints}
    assert len(set(expected.values())) < len(rows) - 50


def test_tree_search_equals_a_scan():
    rng = random.Random(2)
    values = [0]
    while len(values) < 600:
        value = rng.choice(values) ^ (1 << rng.randrange(64)) if rng.random() < 0.7 else rng.getrandbits(64)
        if value not in values:
            values.append(value)
    tree = BKTree(values[0])
    for value in values[1:]:
        tree.add(value)
    for value in values[:100]:
        assert sorted(tree.within(value, 2)) == sorted(v for v in values if (v ^ value).bit_count() <= 2)


def test_very_long_text():
    text = " ".join(f"w{i % 7919}" for i in range(200_000))
    assert fingerprint(text, 3) == fingerprint(text.upper(), 3) != 0


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(5, "a b c d"), (5, "a b c d"), (2, "a b c d"), (None, "a b c d"), (None, "z")]
    found = near_duplicate_groups(table(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 2), (2, 2), (5, 2), (5, 2)]
    kept = drop_near_duplicates(table(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text, r.fingerprint) for r in kept) == [(0, "z", "other"), (2, "a b c d", "other")]
    assert near_duplicate_groups(table(spark, [])).collect() == []


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)] + [(3, 259), (3, 3)]
    links = spark.createDataFrame(chain + star + [(None, 4)], "a long, b long")
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {i: 100 for i in range(101, 141)} | {i: 3 for i in [7, *range(200, 260)]}


def test_one_row_of_a_group_stays_whatever_its_ids(spark):
    base = " ".join(f"w{i}" for i in range(400))
    near = [base, base.upper(), base + " ", base.replace("w7 ", "W7 ")]
    rows = [(1, t) for t in near] + [(None, base), (1, "something else altogether"), (None, "no id"), (None, "NO id")]
    kept = drop_near_duplicates(table(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text.lower().strip()) for r in kept) == [(0, "no id"), (1, "something else altogether"), (1, base)]


def test_other_radii_in_crowded_shards(spark):
    rows = near_texts(60)
    prints = [(i, slow_fingerprint(t)) for i, t in rows]
    for radius in (0, 1, 3, 4):
        found = near_duplicate_groups(table(spark, rows), radius=radius, shard_limit=1).collect()
        assert {r.doc_id: r.component_id for r in found} == smallest_reachable(prints, radius)
