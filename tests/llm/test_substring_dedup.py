"""Repeated passages against a brute-force search over all windows."""

import random
import re

from tillflow.llm.substring_dedup import remove_repeated_passages

SPACE = re.compile("[\x20\x09-\x0d]+")


def brute_force(rows, window):
    words = [(doc, [w for w in SPACE.split(text or "") if w]) for doc, text in rows]
    earliest = {}
    for doc, own in words:
        for i in range(len(own) - window + 1):
            key = tuple(own[i : i + window])
            earliest[key] = min(earliest.get(key, (doc, i)), (doc, i))
    out = []
    for doc, own in words:
        gone = set()
        for i in range(len(own) - window + 1):
            if earliest[tuple(own[i : i + window])] != (doc, i):
                gone.update(range(i, i + window))
        out.append((doc, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return sorted(out)


def result(spark, rows, window=20, parts=3):
    docs = spark.createDataFrame(rows, "doc_id long, text string, version int, pos string").repartition(parts)
    return sorted(tuple(r) for r in remove_repeated_passages(docs, window=window).collect())


def padded(rows):
    """With columns whose names the operator uses itself."""
    return [(doc, text, 1, "x") for doc, text in rows]


def test_random_texts(spark):
    rng = random.Random(5)
    texts = []
    for doc in range(120):
        own = [rng.choice("abcdé") for _ in range(rng.randrange(0, 60))]
        for _ in range(rng.randrange(3)):
            if texts:
                other = rng.choice(texts)[1].split()
                at = rng.randrange(len(other) + 1)
                own[len(own) // 2 : len(own) // 2] = other[at : at + rng.randrange(40)]
        texts.append((doc, " ".join(own)))
    for window in (2, 7, 20):
        assert result(spark, padded(texts), window) == brute_force(texts, window)


def test_odd_rows(spark):
    long = " ".join(f"w{i % 977}" for i in range(60_000))
    rows = [
        (9, "a b c " * 12), (1, None), (2, ""), (3, " \t\n\x0b"), (4, "one two"), (5, "x " * 19), (6, "x " * 20), (7, "x " * 45),
        (8, long), (10, long), (11, "new start " + long[:400]), (12, "  a b c\n" * 12),
    ]
    assert result(spark, padded(rows)) == brute_force(rows, 20)


def test_many_copies_of_one_text(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [(i, passage if i % 3 else f"own{i} " + passage + f" end{i}") for i in range(600)]
    assert result(spark, padded(rows), parts=12) == brute_force(rows, 20)


def test_equal_rows_and_missing_ids(spark):
    text = " ".join(f"p{i}" for i in range(25))
    rows = [(3, text), (3, text), (None, text), (5, text + " more")]
    found = result_by_id(spark, rows)
    assert found == [(None, 25, 0), (3, 25, 25), (3, 25, 25), (5, 26, 25)]


def result_by_id(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted(((r.doc_id, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect()), key=lambda r: (r[0] is not None, r))


def test_empty_table(spark):
    assert result(spark, []) == []
