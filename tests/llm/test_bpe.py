"""Ids and decoded texts against the tokenizers library."""

import os
import random
import unicodedata

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillflow.llm.bpe import WordTokenizer, decode_ids, encode_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    None, "", " \n\t", "The cat's whiskers aren't 1234 long!!!", "ΑΣ ΣΑΣ İstanbul ǅ ß ﬁ", "éà 가", "\x1c\x85 ​　x᠎y",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|endof text|>", "🙂👩‍👩‍👧 日本語テキスト", "\x00\x01\x7f", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "!?" * 40, "x" * 3000, "ab " * 50_000,
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


@pytest.fixture(scope="module")
def ours():
    with open(FILE, encoding="utf-8") as file:
        return WordTokenizer(file.read())


def test_random_texts(library, ours):
    rng = random.Random(1)
    pieces = ["th", "ing", "ation", "er", "é", "ß", "'s", "'", "9", "-", " ", "Ü", "qu", "zz", "ee", "the", "st", "str", "Σ", "日", "!"]
    for i in range(3000):
        if i % 3:
            text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 40)))
        else:
            text = "".join(chr(rng.choice((rng.randrange(0x250), rng.randrange(0xD800), rng.randrange(97, 123)))) for _ in range(20))
            text = "".join(c for c in text if unicodedata.category(c) != "Cn")
        expected = library.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == expected, text
        assert ours.decode(expected) == library.decode(expected, skip_special_tokens=False)


def test_tables(spark, library):
    rows = [(i % 9, text, "kept") for i, text in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded_text string").repartition(3)
    encoded = encode_texts(docs, FILE)
    decoded = decode_ids(encoded.withColumn("copy", encoded.token_ids), FILE).collect()
    expected = [library.encode(text or "", add_special_tokens=False).ids for text in ODD]
    found = sorted((r.doc_id, np.frombuffer(r.copy, "<u4").tolist(), r.decoded, r.decoded_text) for r in decoded)
    assert found == sorted((i % 9, ids, library.decode(ids, skip_special_tokens=False), "kept") for i, ids in enumerate(expected))
    at_once = encode_texts(docs, FILE, decoded_col="again").collect()
    assert sorted((r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist(), r.again, r.decoded_text) for r in at_once) == found
    assert encode_texts(docs.limit(0), FILE).collect() == []
