"""Benchmark passages against a direct comparison of all windows."""

import random
import re

import numpy as np
import pytest

from tillflow.llm import decontaminate
from tillflow.llm.decontaminate import FMIndex, drop_contaminated, find_benchmark_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window):
    out = []
    for doc, text in docs:
        own, hit, named = words(text), set(), set()
        for item, item_text in items:
            other = words(item_text)
            size = min(window, len(other))
            cuts = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if other else set()
            for i in range(len(own) - size + 1):
                if size and tuple(own[i : i + size]) in cuts:
                    hit.update(range(i, i + size))
                    named.add(str(item))
        out.append((doc, len(own), len(hit), sorted(named)))
    return out


def result(spark, docs, items, window=10):
    table = spark.createDataFrame([(d, t, 5, 6) for d, t in docs], "doc_id long, text string, n_words int, row int").repartition(3)
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, window int")
    found = find_benchmark_passages(table, benchmark, ["doc_id"], window=window).collect()
    return sorted((r.row.doc_id, r.n_words, sum(s.after - s.first for s in r.spans), r["items"]) for r in found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_random_texts(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    rng = random.Random(8)
    vocabulary = ["The", "cat", "é", "9", "Über", "of", "a-b", "x"]
    text = lambda n, more=(): " ".join(rng.choice([*vocabulary, *more]) for _ in range(n))
    items = [(i, text(rng.choice((0, 2, 9, 10, 11, 25)))) for i in range(12)] + [(50, None), (51, " ... "), (3, text(12))]
    docs = []
    for i in range(80):
        own = text(rng.randrange(60), ["other"] * 4)
        if i % 3:
            other = rng.choice(items)[1] or ""
            own = own[: len(own) // 2] + " " + other.upper() + " " + own[len(own) // 2 :]
        docs.append((i, own))
    docs += [(200, None), (201, ""), (202, "?!"), (203, " ".join(f"{w} the" for w in vocabulary) * 4000)]
    assert result(spark, docs, items, 10) == brute_force(docs, items, 10)


def test_empty_tables(spark):
    assert result(spark, [(1, "one two"), (2, None)], []) == [(1, 2, 0, []), (2, 0, 0, [])]
    assert result(spark, [], [(1, "one two")]) == []


def test_clean_documents_stay_whole(spark):
    docs = spark.createDataFrame([(1, "in here: one two three", "x"), (2, "one two", "y"), (2, "one two", "y"), (None, None, None)], "doc_id long, text string, spans string")
    benchmark = spark.createDataFrame([(None, "One two three")], "item_id long, text string")
    kept = drop_contaminated(docs, benchmark)
    assert kept.schema == docs.schema
    assert sorted(map(str, map(tuple, kept.collect()))) == ["(2, 'one two', 'y')"] * 2 + ["(None, None, None)"]


def test_index_finds_every_place():
    rng = np.random.default_rng(4)
    symbols = np.append(rng.integers(0, 5, 4000), 0)
    index = FMIndex(symbols)
    windows = np.array([[1, 2, 3], [0, 4, 4], [0, 0, 2], [1, 1, 1], [4, 3, 9]])
    lengths = np.array([3, 2, 1, 3, 3])
    window, low, high = index.search(windows, lengths)
    found = {int(w): sorted(index.locate(np.arange(a, b)).tolist()) for w, a, b in zip(window, low, high)}
    for w, (row, size) in enumerate(zip(windows, lengths)):
        expected = [i for i in range(len(symbols) - size + 1) if (symbols[i : i + size] == row[-size:]).all()]
        assert found.get(w, []) == expected


def test_blocks_are_searched_one_at_a_time(spark, monkeypatch):
    events, read, write = [], decontaminate._blocks, decontaminate.stage

    def blocks(*args):
        for block in read(*args):
            events.append("read")
            yield block

    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 1)
    monkeypatch.setattr(decontaminate, "_blocks", blocks)
    monkeypatch.setattr(decontaminate, "stage", lambda *args: events.append("write") or write(*args))
    assert result(spark, [(1, "one two three four")], [(1, "one"), (2, "three four"), (3, "two")]) == [(1, 4, 4, ["1", "2", "3"])]
    assert events == ["read", "read", "write", "read", "write"]
