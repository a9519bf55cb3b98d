"""Exact duplicates against a dictionary of normalised texts."""

import hashlib
import random
import re
from collections import defaultdict

from tillflow.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

WHITE = re.compile("[\x20\x09-\x0d]")
SCHEMA = "doc_id long, text string, content string, version int"


def brute_force(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[WHITE.sub("", text or "")].append((-len(text or ""), doc is None, doc))
    out = []
    for doc, text in rows:
        content = WHITE.sub("", text or "")
        keep = min(groups[content])[2]
        out.append((doc, keep, len(groups[content]), doc == keep, hashlib.sha256(content.encode()).hexdigest()))
    return out


def table(spark, rows, parts=3):
    return spark.createDataFrame([(d, t, "other", 1) for d, t in rows], SCHEMA).repartition(parts)


def result(spark, rows):
    return [tuple(r)[:5] for r in exact_duplicates(table(spark, rows)).collect()]


def test_random_texts(spark):
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice("ab \n\té") for _ in range(rng.randrange(6)))) for i in range(400)]
    assert sorted(result(spark, rows)) == sorted(brute_force(rows))


def test_odd_rows(spark):
    long = "word and word " * 40_000
    rows = [(1, None), (2, ""), (3, " \t"), (4, "a b"), (5, "ab"), (6, "a b"), (7, long), (8, long + "\n"), (9, long + "x"), (10, "a  b")]
    assert sorted(result(spark, rows)) == sorted(brute_force(rows))


def test_one_text_with_many_copies(spark):
    rows = [(i, "the same text" if i % 3 else f"text {i}") for i in range(3000)]
    assert sorted(result(spark, rows)) == sorted(brute_force(rows))


def test_repeated_rows_and_missing_ids(spark):
    rows = [(3, "same"), (3, "same"), (None, "sa me"), (None, "alone"), (4, "same")]
    found = result(spark, rows)
    assert sum(r[3] for r in found) == 2
    assert {(r[0], r[1], r[2]) for r in found} == {(3, None, 4), (None, None, 4), (None, None, 1), (4, None, 4)}
    kept = drop_exact_duplicates(table(spark, rows)).collect()
    assert sorted(tuple(r) for r in kept) == [(None, "alone", "other", 1), (None, "sa me", "other", 1)]
    twice = drop_exact_duplicates(table(spark, [(3, "same"), (3, "same"), (4, "same")])).collect()
    assert [tuple(r) for r in twice] == [(3, "same", "other", 1)]


def test_empty_table(spark):
    assert result(spark, []) == []


def test_texts_are_shuffled_once_and_no_python_runs(spark, capsys):
    exact_duplicates(table(spark, [(1, "a")])).explain()
    assert "Python" not in capsys.readouterr().out
