"""Encode texts into the ids of a published byte-pair vocabulary, and decode them.

Byte-pair encoding merges the pair of lowest rank again and again.  Its result can also be
read off from left to right, without merging:

* Each prefix of a word has exactly one last token in its encoding.
* A token may follow another only if encoding the two together leaves them as they are.
* So the last token of a prefix is the one vocabulary entry that ends there and is
  compatible with the last token of the prefix before it.

An automaton over all vocabulary entries names those that end at each place of a word.  The
last tokens are stored for every prefix, and following them back from the end gives the
ids.  Words repeat, so tasks remember the ids of words they have seen, up to a bound.

Letters and digits are told apart by the Unicode tables of Python's packages.  Characters
assigned after Unicode 15.1 may be cut otherwise than by the ``tokenizers`` library.

The vocabulary files are those of the ``tokenizers`` library with lower-cased words that
carry an end mark.  A file is read once on the driver and sent to the tasks (a few MB).
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from tillflow.llm.rows import parts

#: Words remembered by a task, and entries compared by it.
REMEMBERED_WORDS = 300_000
REMEMBERED_PAIRS = 300_000
#: Added to a byte that ends a word; its symbol differs from the same byte inside a word.
END = 256


def byte_names() -> list[str]:
    """The printable character by which vocabulary files name each byte.

    Visible Latin-1 characters stand for themselves; the others follow from code point 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    names = {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [names[b] for b in range(256)]


class WordTokenizer:
    """Ids for texts and texts for ids, by the rules of one vocabulary file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not suffix or spec["decoder"] is not None:
            raise ValueError("the file must hold a BPE vocabulary with end-of-word marks and no decoder")
        self.names = {i: name for name, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names |= {i: name for name, i in self.special.items()}
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find_words = regex.compile(pattern).findall
        self.find_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"\b\B")
        byte_of = {name: b for b, name in enumerate(byte_names())}

        def symbols(name: str) -> str:
            ends = name.endswith(suffix)
            values = [byte_of[c] for c in (name[: -len(suffix)] if ends else name)]
            return "".join(map(chr, values[:-1])) + chr(values[-1] + END * ends)

        self.entries = {i: symbols(name) for name, i in model["vocab"].items()}
        ids = model["vocab"]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(map(_pair, model["merges"]))}
        self.single = {entry: i for i, entry in self.entries.items() if len(entry) == 1}
        self.endings = ahocorasick.Automaton()
        for i, entry in self.entries.items():
            if self._merge(entry) == [i]:
                self.endings.add_word(entry, (len(entry), i))
        self.endings.make_automaton()
        self.known_pairs: dict[tuple[int, int], bool] = {}
        self.known_words: dict[str, tuple[int, ...]] = {}

    def _merge(self, symbols: str) -> list[int]:
        """Encoding by its definition; used to test entries and pairs of entries."""
        ids = [self.single[s] for s in symbols]
        while len(ids) > 1:
            ranked = [(self.merges[pair][0], at) for at, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
            if not ranked:
                break
            at = min(ranked)[1]
            ids[at : at + 2] = [self.merges[ids[at], ids[at + 1]][1]]
        return ids

    def _compatible(self, first: int, second: int) -> bool:
        known = self.known_pairs.get((first, second))
        if known is None:
            if len(self.known_pairs) >= REMEMBERED_PAIRS:
                self.known_pairs.clear()
            known = self._merge(self.entries[first] + self.entries[second]) == [first, second]
            self.known_pairs[first, second] = known
        return known

    def encode_word(self, word: str) -> tuple[int, ...]:
        raw = word.encode("utf-8", "surrogatepass").decode("latin-1")
        symbols = raw[:-1] + chr(ord(raw[-1]) + END)
        last: list[int | None] = [None] * len(symbols)
        for at, (size, token) in self.endings.iter(symbols):
            if last[at] is None:
                before = at - size
                if before < 0 or (last[before] is not None and self._compatible(last[before], token)):
                    last[at] = token
        out, at = [], len(symbols) - 1
        while at >= 0:
            out.append(last[at])
            at -= len(self.entries[last[at]])
        return tuple(reversed(out))

    def _encode_plain(self, text: str, ids: list[int]) -> None:
        known = self.known_words
        # Each character is lower-cased by itself, so a final sigma gets no form of its own.
        for word in self.find_words(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()):
            own = known.get(word)
            if own is None:
                own = self.encode_word(word)
                if len(word) < 64:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    known[word] = own
            ids.extend(own)

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        done = 0
        for found in self.find_special.finditer(text):
            self._encode_plain(text[done : found.start()], ids)
            ids.append(self.special[found[0]])
            done = found.end()
        self._encode_plain(text[done:] if done else text, ids)
        return ids

    def decode(self, ids: list[int]) -> str:
        """Names of the tokens, joined by spaces, as the library gives them without a decoder."""
        return " ".join(map(self.names.__getitem__, ids))


def _pair(merge: list[str] | str) -> tuple[str, str]:
    first, second = merge.split(" ") if isinstance(merge, str) else merge
    return first, second


_loaded: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """Built once for each worker process."""
    key = hash(definition)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = WordTokenizer(definition)
    return _loaded[key]


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "token_ids", decoded_col: str | None = None) -> DataFrame:
    """``docs`` with its texts replaced by ``ids_col``: ids as little-endian unsigned 32-bit integers.

    With ``decoded_col``, the ids are decoded again at once and the text stands in that column.

    NULL and empty texts have no ids.  Strings of special tokens inside a text become
    those tokens; none is added.  Other columns and repeated rows pass unchanged.  New
    columns must not have the names of old ones, but for that of the text.
    """
    definition = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in parts(batches):
            ids = [tokenizer.encode(t.as_py() or "") for t in batch.column(text_col)]
            packed = pa.array([np.array(i, "<u4").tobytes() for i in ids], pa.binary())
            out = _replaced(batch, text_col, ids_col, packed)
            if decoded_col:
                decoded = pa.array([tokenizer.decode(i) for i in ids], pa.string())
                out = pa.RecordBatch.from_arrays([*out.columns, decoded], names=[*out.schema.names, decoded_col])
            yield out

    schema = _schema(docs, text_col, ids_col, BinaryType())
    if decoded_col:
        if decoded_col in schema.names:
            raise ValueError(f"the table has a column {decoded_col} already")
        schema = schema.add(decoded_col, StringType())
    return docs.mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, tokenizer_file: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with its ids replaced by ``text_col``; NULL ids decode to an empty text."""
    definition = encoded.sparkSession.sparkContext.broadcast(_read(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _tokenizer(definition.value).decode
        for batch in parts(batches):
            texts = [decode(np.frombuffer(ids.as_py() or b"", "<u4").tolist()) for ids in batch.column(ids_col)]
            yield _replaced(batch, ids_col, text_col, pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, _schema(encoded, ids_col, text_col, StringType()))


def _schema(df: DataFrame, old: str, new: str, kind: BinaryType | StringType) -> StructType:
    if new != old and new in df.columns:
        raise ValueError(f"the table has a column {new} already")
    return StructType([StructField(new, kind) if f.name == old else f for f in df.schema.fields])


def _replaced(batch: pa.RecordBatch, old: str, new: str, values: pa.Array) -> pa.RecordBatch:
    names = batch.schema.names
    return pa.RecordBatch.from_arrays([values if n == old else batch.column(n) for n in names], names=[new if n == old else n for n in names])
