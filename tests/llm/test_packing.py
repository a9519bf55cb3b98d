"""Pieces against the tokenizers library, and packings against their bounds and exhaustive search."""

import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillflow.llm.packing import cut_into_pieces, fullest, packed_sequences, place_pieces, plan_sequences, vocabulary_files

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    None, "", " ", "  two  spaces ", "line\n next \n\n last\t tab", "a<|endoftext|>b <|endoftext|> c", "don't DON'T  é 　x", "\x1c x\x85 y", "word " * 3000,
    " " * 5000 + "x", "x" * 5000, "\n " * 700, "same text", "same text", "ends with space ",
]


def pieces(spark, texts, length=1024):
    ranks, special = vocabulary_files(FOLDER, "byte_bpe_50k")
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, row string, place int").repartition(3)
    return cut_into_pieces(docs, ranks, end_id=2, length=length, special=special)


@pytest.mark.parametrize("length", [1024, 7])
def test_pieces_are_those_of_the_library(spark, length):
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choice([" ", "\n", "ab", "é", "'s", "12", ".", " ", "<|endoftext|>"]) for _ in range(rng.randrange(40))) for _ in range(400)]
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    found = defaultdict(list)
    for row in sorted(pieces(spark, texts, length).collect(), key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.piece == 0 or len(ids) == length
        assert row.start == len(found[row.doc_id]) and 0 < row.length == len(ids) <= length
        found[row.doc_id] += ids
    assert [found[i] for i in range(len(texts))] == [library.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]


def test_fullest_combination():
    rng = random.Random(4)
    for _ in range(300):
        lengths = [rng.randrange(1, 12) for _ in range(rng.randrange(9))]
        room = rng.randrange(0, 30)
        best = max(sum(c) for n in range(len(lengths) + 1) for c in itertools.combinations(lengths, n) if sum(c) <= room)
        chosen = fullest(Counter(lengths), room)
        assert sum(length * n for length, n in chosen.items()) == best and Counter(chosen) <= Counter(lengths)


def test_plans_take_every_piece_and_few_sequences():
    rng = random.Random(6)
    for _ in range(20):
        counts = Counter(min(1024, int(rng.lognormvariate(5.5, 1)) + 1) for _ in range(20_000))
        plan = plan_sequences(counts, 1024)
        used = Counter()
        for times, chosen in plan:
            assert sum(length * n for length, n in chosen.items()) <= 1024
            used.update({length: n * times for length, n in chosen.items()})
        assert used == counts
        assert sum(times for times, _ in plan) <= -(-sum(length * n for length, n in counts.items()) // 1024) + 1


def test_places_have_no_gaps(spark):
    rng = random.Random(8)
    texts = TEXTS + ["word " * rng.randrange(900) for _ in range(300)] + ["copy of a text"] * 500
    cut = pieces(spark, texts)
    placed = place_pieces(cut).collect()
    assert len(placed) == cut.count()
    sequences = defaultdict(list)
    for row in placed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= -(-sum(r.length for r in placed) // 1024) + 1
    whole = {r.sequence_id: r for r in packed_sequences(spark.createDataFrame(placed)).collect()}
    assert whole.keys() == sequences.keys()
    assert all(whole[r.sequence_id].ids[4 * r.offset :][: 4 * r.length] == r.ids for r in placed)


def test_odd_lengths_and_no_rows(spark):
    assert place_pieces(pieces(spark, [])).collect() == []
    for length in (0, 1025, None):
        with pytest.raises(ValueError, match="1 to 1024"):
            place_pieces(spark.createDataFrame([(length,)], "length long"))
