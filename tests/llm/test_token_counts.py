"""Totals after batches of changes against a count of the latest snapshot.  Texts are made up for the test."""

import os
import random
from collections import Counter

from tokenizers import Tokenizer

from tillflow.llm import token_counts
from tillflow.llm.token_counts import commit_snapshot, committed_counts, rank_counter, token_totals

SCHEMA = "doc_id long, text string, source string, lang string, tokens int, sign string"
WORDS = lambda: lambda texts: [len(t.split()) for t in texts]


def table(spark, rows):
    return spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA).repartition(3)


def totals(spark, folder):
    return {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in token_totals(spark, folder).collect()}


def expected(rows, tokenizer):
    documents, tokens = Counter(), Counter()
    for _, text, source, lang in rows:
        documents[source, lang, tokenizer] += 1
        tokens[source, lang, tokenizer] += len((text or "").split())
    return {k: (documents[k], tokens[k]) for k in documents}


def test_batches_of_changes(spark, tmp_path):
    rng = random.Random(4)
    folder = str(tmp_path / "rollup")
    row = lambda i: (i, "w " * rng.randrange(9), rng.choice(["a", "b", None]), rng.choice(["en", "de"]))
    rows = [row(i) for i in range(60)] + [(None, "no id", "a", None), (None, None, None, None), (5, "twice", "a", "en"), (5, "twice", "a", "en")]
    for step in range(3):
        assert commit_snapshot(table(spark, rows), folder, f"day{step}", "v1", WORDS)
        assert totals(spark, folder) == expected(rows, "v1")
        before = committed_counts(spark, folder).count()
        assert not commit_snapshot(table(spark, rows[:3]), folder, f"day{step}", "v1", WORDS)
        assert commit_snapshot(table(spark, rows), folder, f"again{step}", "v1", WORDS)
        assert committed_counts(spark, folder).count() == before
        rows = [row(r[0]) if r[0] and r[0] % 5 == step else r for r in rows if r[0] != step * 7] + [row(100 + step)]
    commit_snapshot(table(spark, rows), folder, "other", "v2", WORDS)
    assert {k: v for k, v in totals(spark, folder).items() if k[2] == "v2"} == expected(rows, "v2")
    commit_snapshot(table(spark, []), folder, "emptied", "v1", WORDS)
    assert {k[2] for k in totals(spark, folder)} == {"v2"}


def test_batches_at_once_count_once_each(spark, tmp_path, monkeypatch):
    folder, publish = str(tmp_path / "rollup"), token_counts.publish
    first, second = [(1, "a b", "s", "en"), (2, "c", "s", "en")], [(1, "a b", "s", "en"), (3, "d e f", "t", "en")]

    def commit_while_another_does(other, rows):
        def overtaken(*args):
            monkeypatch.setattr(token_counts, "publish", publish)
            assert commit_snapshot(table(spark, rows), folder, other, "v1", WORDS)
            return publish(*args)

        monkeypatch.setattr(token_counts, "publish", overtaken)

    commit_while_another_does("day 1", first)
    assert not commit_snapshot(table(spark, first), folder, "day 1", "v1", WORDS)
    assert totals(spark, folder) == expected(first, "v1")
    commit_while_another_does("day 2", first + second)
    assert commit_snapshot(table(spark, second), folder, "day 3", "v1", WORDS)
    assert totals(spark, folder) == expected(second, "v1")


def test_counts_equal_the_same_vocabulary_in_another_library():
    folder = os.environ["TOKENIZER_DIR"]
    texts = ["", "Hello  there\n", "<|endoftext|>", "é" * 50]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    counts = rank_counter(os.path.join(folder, "byte_bpe_50k.tiktoken"))()(texts)
    assert counts == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
