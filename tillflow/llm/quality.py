"""Score the quality of texts with a generalised additive model.

The model adds one number for each feature and one for each of a few pairs of features.  The
numbers stand in lookup tables over bins, so a score can be read and explained, and scoring
is a handful of vectorised additions.

Training takes turns: in each round every feature gets a shallow tree fitted to what the
others leave unexplained, and a small part of it is added to the feature's table.  When the
single tables have settled, the pairs that explain most of the rest are chosen and learnt
in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillflow.llm.labelled import choose_rows, training_texts
from tillflow.llm.word_arrays import NOT_SPACE, byte_class, find_words, mix, text_slices, window_hashes

#: Labelled rows to learn from at most.
TRAINING_ROWS = 20_000

_CLASSES = {
    "upper": byte_class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "lower": byte_class(b"abcdefghijklmnopqrstuvwxyz"),
    "digits": byte_class(b"0123456789"),
    "stops": byte_class(b".,;:?'\"()-"),
    "exclaims": byte_class(b"!"),
    "symbols": byte_class(b"#$%&*+/<=>@[\\]^_`{|}~"),
    "lines": byte_class(b"\n"),
    "beyond_ascii": byte_class(bytes(range(128, 256))),
}
FEATURES = (*_CLASSES, "log_words", "word_length", "distinct_words", "repeated_next", "distinct_triples", "bare_marks")


def features(column: pa.Array) -> np.ndarray:
    """One row of numbers for each text.

    Shares of character classes among all bytes, the logarithm of the word count, mean word
    length, and among the words: distinct ones, those equal to the word before, distinct
    runs of three, and those of a single byte that is no letter or digit.
    """
    out = np.zeros((len(column), len(FEATURES)))
    plain = _CLASSES["upper"] | _CLASSES["lower"] | _CLASSES["digits"] | _CLASSES["beyond_ascii"]
    for first, after, data, offsets in text_slices(column):
        own = out[first:after]
        size = np.maximum(np.diff(offsets), 1)
        for i, table in enumerate(_CLASSES.values()):
            own[:, i] = np.diff(np.append(0, np.cumsum(table[data], dtype=np.int64))[offsets]) / size
        words = find_words(data, offsets, NOT_SPACE)
        count = np.diff(words.bounds)
        text = np.repeat(np.arange(after - first), count)
        some = np.maximum(count, 1)
        per_text = lambda at: np.bincount(text[at], minlength=after - first) / some
        spread = mix(text.astype(np.uint64) + np.uint64(1))
        left = words.left()
        lengths = words.ends - words.starts
        again = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1]))[: len(text)]
        triples = np.flatnonzero(left >= 3)
        own[:, 8] = np.log1p(count)
        own[:, 9] = np.bincount(text, lengths, after - first) / some
        own[:, 10] = per_text(np.unique(words.hashes ^ spread[: len(text)], return_index=True)[1])
        own[:, 11] = per_text(again)
        own[:, 12] = per_text(triples[np.unique((window_hashes(words.hashes, 3) ^ spread)[triples], return_index=True)[1]])
        own[:, 13] = per_text((lengths == 1) & ~plain[data[words.starts]]) if len(text) else 0
    return out


@dataclass
class AdditiveModel:
    """Lookup tables by bin; ``pairs`` use the coarse bins of two features."""

    base: float
    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def score(self, values: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features."""
        total = np.full(len(values), self.base)
        for column, edges, table in zip(values.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column, "right")]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[_bins(values, self.coarse, a), _bins(values, self.coarse, b)]
        return 1 / (1 + np.exp(-total))


def _bins(values: np.ndarray, edges: list[np.ndarray], feature: int) -> np.ndarray:
    return np.searchsorted(edges[feature], values[:, feature], "right")


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int, least: float = 5.0) -> np.ndarray:
    """Step function over ordered bins: up to ``depth`` levels of the best cuts."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    value = np.full(len(gradient), g[-1] / (w[-1] + 1.0))
    if depth and len(gradient) > 1:
        left = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
        left[(w[:-1] < least) | (w[-1] - w[:-1] < least)] = -1
        cut = int(np.argmax(left))
        if left[cut] > g[-1] ** 2 / (w[-1] + 1) + 1e-9:
            value[: cut + 1] = _tree(gradient[: cut + 1], weight[: cut + 1], depth - 1, least)
            value[cut + 1 :] = _tree(gradient[cut + 1 :], weight[cut + 1 :], depth - 1, least)
    return value


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Best cut of one feature, then one of the other on each side; its gain and its table."""
    best, table = -1.0, np.zeros_like(gradient)
    for flip in (False, True):
        g, w = (gradient.T, weight.T) if flip else (gradient, weight)
        for cut in range(1, len(g)):
            sides = [_tree(g[part].sum(0), w[part].sum(0), 1) for part in (slice(cut), slice(cut, None))]
            gain = sum((v * (2 * g[part].sum(0) - v * w[part].sum(0))).sum() for v, part in zip(sides, (slice(cut), slice(cut, None))))
            if gain > best:
                grown = np.concatenate([np.tile(sides[0], (cut, 1)), np.tile(sides[1], (len(g) - cut, 1))])
                best, table = gain, grown.T if flip else grown
    return best, table


def fit(values: np.ndarray, labels: np.ndarray, rounds: int = 200, rate: float = 0.1, bins: int = 32, n_pairs: int = 6) -> AdditiveModel:
    """Without rows, or with a single label, every text gets the share of label 1 (0.5 without rows)."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(0) for c in values.T]
    coarse = [np.unique(np.quantile(c, np.linspace(0, 1, 9)[1:-1])) if len(c) else np.zeros(0) for c in values.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, coarse, [np.zeros(len(e) + 1) for e in edges], [], [])
    if len(np.unique(labels)) < 2:
        return model
    total = np.full(len(labels), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    own = [_bins(values, edges, f) for f in range(values.shape[1])]
    for _ in range(rounds):
        for place, table in zip(own, model.tables):
            gradient, weight = slopes()
            step = rate * _tree(np.bincount(place, gradient, len(table)), np.bincount(place, weight, len(table)), 2, 1.0)
            table += step
            total += step[place]

    rough = [_bins(values, coarse, f) for f in range(values.shape[1])]

    def grow(a: int, b: int, gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        shape = len(coarse[a]) + 1, len(coarse[b]) + 1
        place = rough[a] * shape[1] + rough[b]
        sums = (np.bincount(place, x, shape[0] * shape[1]).reshape(shape) for x in (gradient, weight))
        return *_pair_tree(*sums), place

    now = slopes()
    gains = {(a, b): grow(a, b, *now)[0] for a, b in combinations(range(values.shape[1]), 2)}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:n_pairs]
    model.pair_tables = [np.zeros((len(coarse[a]) + 1, len(coarse[b]) + 1)) for a, b in model.pairs]
    for _ in range(rounds // 8):
        for (a, b), table in zip(model.pairs, model.pair_tables):
            _, step, place = grow(a, b, *slopes())
            table += rate * step
            total += rate * step.ravel()[place]
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1, limit: int = TRAINING_ROWS) -> AdditiveModel:
    """Fits on up to ``limit`` labelled documents outside the held-out fold.

    Tasks turn texts into features; only those reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64())), batch.column("label")], names=["features", "label"])

    chosen = training_texts(docs, choose_rows(labels, "quality", folds, fold, limit)).select("text", "label")
    rows = chosen.mapInArrow(run, "features array<double>, label int").toArrow()
    values = rows["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
    order = np.lexsort((*values.T, rows["label"].to_numpy()))
    return fit(values[order], rows["label"].to_numpy()[order].astype(float))


def score_quality(docs: DataFrame, model: AdditiveModel, columns: list[str], text_col: str = "text") -> DataFrame:
    """(``row``: a struct of the named ``columns``, ``score`` from 0 to 1) for each row of ``docs``.

    A NULL text is scored as an empty one.
    """
    rows = docs.select(F.struct(*[docs[c] for c in columns]).alias("row"), docs[text_col].cast("string").alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = sent.value.score(features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores)], names=["row", "score"])

    return rows.mapInArrow(run, StructType([rows.schema["row"], StructField("score", DoubleType())]))


def drop_low_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """The documents that the model scores 0.5 or more, with all their columns."""
    return score_quality(docs, model, docs.columns).where("score >= 0.5").select("row.*")
