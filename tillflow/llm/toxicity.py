"""Score the toxicity of texts from the pieces of their words.

Every word is taken apart into runs of three to six bytes, its ends marked.  Each piece has a
short vector, a text is the mean of its pieces' vectors, and a linear softmax turns the
mean into a chance.  Vectors and softmax are trained together.  A word that repeats the one before it counts
once, and every text has a few neutral pieces besides its own, so a text of few different
words isn't judged by chance.  A misspelt word shares most
pieces with the word it comes from, so it is recognised without having been seen.

For scoring, vectors and weights are multiplied out once to a single number for each piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillflow.llm.labelled import choose_rows, training_texts
from tillflow.llm.word_arrays import ALPHANUMERIC, find_words, text_slices

#: Toxic rows and other rows to learn from at most.
TOXIC_ROWS = 1_700
OTHER_ROWS = 5_100
#: Other rows for each toxic one in a pass of the training.
OTHERS_PER_TOXIC = 3
#: Numbered places for vectors of pieces, as a power of two.
PLACES_BITS = 20
NEUTRAL_PIECES = 200
#: A piece found in fewer training texts says nothing.
LEAST_TEXTS = 5
PIECES = (3, 4, 5, 6)

_SPACE = 32
_FOLDED = np.where(ALPHANUMERIC, np.arange(256), _SPACE).astype(np.uint64)
_FOLDED[ord("A") : ord("Z") + 1] += np.uint64(32)


def pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each piece length: the place of the piece at every byte, and which ones count.

    Texts are set apart by one more byte each, so text ``i`` has the bytes from
    ``offsets[i] + i`` on.
    """
    words = find_words(data, offsets, ALPHANUMERIC, fold_case=True)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))
    again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])) + 1
    stream = np.insert(_FOLDED[data], offsets, np.uint64(_SPACE))
    steps = np.zeros(len(stream) + 1, np.int8)
    steps[words.starts[again] + text[again] + 1] = 1
    steps[words.ends[again] + text[again] + 1] = -1
    first_time = np.cumsum(steps, dtype=np.int8)[1:] == 0
    stream = np.append(stream, np.full(max(PIECES), _SPACE, np.uint64))
    size = len(stream) - max(PIECES)
    spaces = np.append(0, np.cumsum(stream == _SPACE, dtype=np.int32))
    packed = stream[:size] | stream[1 : size + 1] << np.uint64(8)
    for length in PIECES:
        for at in range(2 if length == PIECES[0] else length - 1, length):
            packed = packed | stream[at : at + size] << np.uint64(8 * at)
        inner = (spaces[length - 1 : size + length - 1] == spaces[1 : size + 1]) & first_time
        yield ((packed + np.uint64(length)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PLACES_BITS), inner


@dataclass
class PieceModel:
    bias: float
    weights: np.ndarray

    def score(self, column: pa.Array) -> np.ndarray:
        """Chance of label 1; a text without words gets that of the bias."""
        out = np.zeros(len(column))
        for first, after, data, offsets in text_slices(column):
            bounds = offsets + np.arange(len(offsets))
            total = count = 0
            for place, inner in pieces(data, offsets):
                values = self.weights[place]
                values *= inner
                total = total + np.diff(np.append(0, np.cumsum(values))[bounds])
                count = count + np.diff(np.append(0, np.cumsum(inner))[bounds])
            out[first:after] = total / (count + NEUTRAL_PIECES)
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -50, 50)))


def bags(column: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each text its distinct places and their shares of all its pieces."""
    places, shares = [], []
    for first, after, data, offsets in text_slices(column):
        found = list(pieces(data, offsets))
        for row in range(after - first):
            part = slice(offsets[row] + row, offsets[row + 1] + row + 1)
            place, count = np.unique(np.concatenate([p[part][inner[part]] for p, inner in found]), return_counts=True)
            places.append(place.astype(np.int32))
            shares.append((count / (count.sum() + NEUTRAL_PIECES)).astype(np.float32))
    return places, shares


def fit(
    places: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray, size: int = 8, steps: int = 600, rate: float = 0.5, batch: int = 64
) -> PieceModel:
    """Stochastic gradient steps, each scaled by the past gradients of its parameter.

    Where label 1 is rare, a pass takes all its rows and the next few of the others, so that
    all others are learnt from without outweighing it.  Without rows, or with a single
    label, every text gets the share of label 1.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    places_count = 1 << PLACES_BITS
    if len(np.unique(labels)) < 2:
        return PieceModel(bias, np.zeros(places_count, np.float32))
    seen = np.zeros(places_count, bool)
    for place in places:
        seen[place] = True
    rng = np.random.default_rng(0)
    vectors = rng.uniform(-1 / size, 1 / size, (places_count, size)).astype(np.float32)
    softmax = np.zeros((2, size), np.float32)
    offset = np.array([0.0, bias])
    past_vectors, past_softmax, past_offset = np.full(places_count, 1e-8, np.float32), np.full((2, size), 1e-8), np.full(2, 1e-8)
    filled = np.flatnonzero([len(place) > 0 for place in places])
    rare, others = filled[labels[filled] == 1], filled[labels[filled] != 1]
    taken = 0
    if 0 < OTHERS_PER_TOXIC * len(rare) < len(others):
        # Very few rows are repeated to fill a batch.
        rare = np.resize(rare, max(len(rare), min(batch // (1 + OTHERS_PER_TOXIC), len(others) // OTHERS_PER_TOXIC)))
        taken, others = OTHERS_PER_TOXIC * len(rare), rng.permutation(others)
        offset[1] = -np.log(OTHERS_PER_TOXIC)
    while steps > 0 and len(filled):
        order = rng.permutation(np.append(rare, others[:taken]) if taken else filled)
        others = np.roll(others, -taken)
        for at in range(0, len(order), batch):
            steps -= 1
            rows = order[at : at + batch]
            place, part = np.concatenate([places[r] for r in rows]), np.concatenate([shares[r] for r in rows])
            lengths = np.array([len(places[r]) for r in rows])
            means = np.add.reduceat(vectors[place] * part[:, None], np.append(0, np.cumsum(lengths)[:-1]))
            scores = means @ softmax.T + offset
            chance = np.exp(scores - scores.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            error = chance - np.eye(2)[labels[rows].astype(int)]
            # With two classes all gradients of a vector point along the difference of their weights.
            along = softmax[1] - softmax[0]
            slope = np.bincount(place, part * np.repeat(error[:, 1], lengths), places_count).astype(np.float32)
            touched = np.flatnonzero(slope)
            slope = slope[touched]
            past_vectors[touched] += slope**2 * (along @ along)
            vectors[touched] -= rate * (slope / np.sqrt(past_vectors[touched]))[:, None] * along
            for parameter, past, gradient in ((softmax, past_softmax, error.T @ means), (offset, past_offset, error.sum(0))):
                past += gradient**2
                parameter -= rate * gradient / np.sqrt(past)
    return PieceModel(float(offset[1] - offset[0]), np.where(seen, vectors @ (softmax[1] - softmax[0]), 0).astype(np.float32))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0) -> PieceModel:
    """Fits on a bounded number of labelled documents outside the held-out fold.

    Tasks take the texts apart; the driver gets numbered pieces with their shares.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, shares = bags(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(places, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32())), batch.column("label")],
                names=["id", "places", "shares", "label"],
            )

    toxic = choose_rows(labels.where("toxic = 1"), "toxic", folds, fold, TOXIC_ROWS)
    others = choose_rows(labels.where("toxic = 0"), "toxic", folds, fold, OTHER_ROWS)
    chosen = toxic.union(others)
    texts = training_texts(docs, chosen).select(F.col("id").cast("long"), "text", "label")
    rows = texts.mapInArrow(run, "id long, places array<int>, shares array<float>, label int").toArrow()
    labels_of, ids = rows["label"].to_numpy(), rows["id"].to_numpy()
    batches = rows.select(["places", "shares"]).to_batches()
    del rows
    places, shares, sizes = common_pieces(batches)
    order = np.lexsort((sizes, labels_of, ids))
    return fit([places[i] for i in order], [shares[i] for i in order], labels_of[order])


def common_pieces(batches: list[pa.RecordBatch]) -> tuple[list[np.ndarray], list[np.ndarray], list[int]]:
    """Places and shares of the pieces that at least ``LEAST_TEXTS`` texts have, and how many each text had.

    Empties the list of batches, so that the driver never holds all pieces twice.
    """
    texts = np.zeros(1 << PLACES_BITS, np.int32)
    for batch in batches:
        np.add.at(texts, batch.column("places").flatten().to_numpy(), 1)
    common = texts >= LEAST_TEXTS
    places, shares, sizes = [], [], []
    while batches:
        batch = batches.pop(0)
        lengths = batch.column("places").value_lengths().to_numpy()
        place, share = (batch.column(c).flatten().to_numpy() for c in ("places", "shares"))
        for end, length in zip(np.cumsum(lengths), lengths):
            kept = common[place[end - length : end]]
            places.append(place[end - length : end][kept])
            shares.append(share[end - length : end][kept])
        sizes += lengths.tolist()
    return places, shares, sizes


def score_toxicity(docs: DataFrame, model: PieceModel, columns: list[str], text_col: str = "text") -> DataFrame:
    """(``row``: a struct of the named ``columns``, ``score`` from 0 to 1) for each row of ``docs``.

    A NULL text is scored as an empty one: by the bias alone.
    """
    rows = docs.select(F.struct(*[docs[c] for c in columns]).alias("row"), docs[text_col].cast("string").alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sent.value.score(batch.column("text")))], names=["row", "score"])

    return rows.mapInArrow(run, StructType([rows.schema["row"], StructField("score", DoubleType())]))
