"""Remove passages that already stand elsewhere in the corpus.

A passage is a window of ``window`` consecutive words.  A window whose words also start
earlier (in a document with a smaller id, or further up in the same document) is a repeat,
and every word that a repeat covers is removed.

Windows are compared level by level, each twice as long as the one before.  The first
level takes half-length windows, and of those only the one with the smallest hash within
each full window: equal full windows choose equal halves, so about one position in six is
enough and no repeat is missed.  Only full windows whose half is repeated are hashed and
compared at the second level; everything else has dropped out.  There is no third level,
as a longer repeat is covered by its own windows.

On the cluster:

* Each slice of texts settles its own repeats first and sends one row for each distinct
  window.  A passage that stands in a third of all documents so arrives once for each
  slice, and not once for each document.
* Sent rows are shuffled by hash and sorted on disk where they don't fit in memory; a
  task reads them as a stream and keeps one row.
* A document with exactly the words of an earlier one is recognised as a whole at the
  first level and sends nothing to the second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.rows import row_version
from tillflow.llm.word_arrays import NOT_SPACE, Words, find_words, join_hashes, mix, run_hashes, text_slices, window_hashes

#: Stands for all windows of a document.
WHOLE = -1

# ``place`` has a second hash in its upper half and the position in its lower half.  What
# differs from row to row stands first, so the rest compresses to almost nothing.
_ROWS = "hash long, place long, known boolean, doc long, version int"
_ROW_TYPES = {"hash": pa.int64(), "place": pa.int64(), "known": pa.bool_(), "doc": pa.int64(), "version": pa.int32()}


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """One row for each row of ``docs``: the id, ``n_words``, ``n_removed`` and ``kept_text``.

    Words are runs of anything but ASCII white space.  ``kept_text`` has the kept words
    joined by one space.  Windows are judged on the input, not on what is left of it.

    A NULL text has no words.  Texts shorter than a window keep all their words.  Ids are
    whole numbers; a NULL id counts as the smallest.  Different texts that share an id
    are separate documents in a fixed order; wholly equal rows are one document, and each
    of them gets its result.  Other columns of ``docs`` are not read.
    """
    if window < 2:
        raise ValueError("a window has two words at least")
    texts = docs.select(
        F.coalesce(docs[id_col].cast("long"), F.lit(-(1 << 63))).alias("doc"),
        # Half of the hash is enough to tell texts of one id apart, and makes the rows shorter.
        F.shiftright(row_version(docs, id_col, text_col), 32).cast("int").alias("version"),
        docs[text_col].cast("string").alias("text"),
    )
    half = (window + 1) // 2
    halves = texts.mapInArrow(lambda batches: _half_windows(batches, half, window), _ROWS)
    suspects = _positions(_repeats(halves, first_too=True), "suspects")
    full = texts.join(suspects, ["doc", "version"]).mapInArrow(lambda batches: _full_windows(batches, half, window), _ROWS)
    repeats = _positions(_repeats(full, first_too=False), "repeats")
    kept = texts.join(repeats, ["doc", "version"], "left").mapInArrow(
        lambda batches: _kept_words(batches, window), "doc long, n_words long, n_removed long, kept_text string"
    )
    return kept.select(
        F.when(F.col("doc") != -(1 << 63), F.col("doc")).alias(id_col), "n_words", "n_removed", "kept_text"
    )


def _positions(found: DataFrame, name: str) -> DataFrame:
    return found.groupBy("doc", "version").agg(F.collect_list("pos").alias(name))


def _repeats(rows: DataFrame, first_too: bool) -> DataFrame:
    """(doc, version, pos) of the windows that stand more than once, with or without the first."""
    by_hash = rows.repartition("hash").sortWithinPartitions("hash", F.shiftright("place", 32), "doc", "version", "place")
    return by_hash.mapInArrow(lambda batches: _neighbours(batches, first_too), "doc long, version int, pos int")


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def _settle(hashes: np.ndarray, proof: np.ndarray, doc: np.ndarray, version: np.ndarray, pos: np.ndarray, first_too: bool) -> pa.RecordBatch:
    """Rows to send for the windows of one slice.

    The first of several equal windows speaks for all of them.  The others are known to
    be repeats already: they travel under a hash of their own, which spreads them evenly.
    """
    order = np.lexsort((pos, version, doc, hashes))
    hashes, proof, doc, version, pos = hashes[order], proof[order], doc[order], version[order], pos[order]
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    later = (doc != doc[first]) | (version != version[first]) | (pos != pos[first])
    known = later.copy()
    if first_too:
        known[first[later]] = True
    own = mix((doc ^ (version.astype(np.int64) << 32)).view(np.uint64) + pos.astype(np.uint64))
    return _rows(np.where(later, own, hashes), proof, pos, known, doc, version)


def _rows(hashes: np.ndarray, proof: np.ndarray, pos: np.ndarray, known: np.ndarray, doc: np.ndarray, version: np.ndarray) -> pa.RecordBatch:
    place = (proof.astype(np.int64) << 32) | (pos.astype(np.int64) - WHOLE)
    values = hashes.view(np.int64), place, known, doc, version
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, _ROW_TYPES.values())], names=list(_ROW_TYPES))


def _owners(words: Words, doc: np.ndarray, version: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, version and position in the document of the words ``at``."""
    row = np.searchsorted(words.bounds, at, "right") - 1
    return doc[row], version[row], at - words.bounds[row]


def _smallest_half(halves: np.ndarray, choices: int) -> np.ndarray:
    """For each position, the smallest of the ``choices`` values from there on."""
    out, reach = halves, 1
    while reach < choices:
        step = min(reach, choices - reach)
        out = np.minimum(out, np.append(out[step:], np.full(min(step, len(out)), np.uint64(2**64 - 1))))
        reach += step
    return out


def _half_windows(batches: Iterator[pa.RecordBatch], half: int, window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, versions = _column(batch, "doc"), _column(batch, "version")
        for first, after, data, offsets in text_slices(batch.column("text")):
            words = find_words(data, offsets, NOT_SPACE)
            doc, version = docs[first:after], versions[first:after]
            fits = words.left() >= window
            if not fits.any():
                continue
            halves = window_hashes(words.hashes, half)
            smallest = _smallest_half(halves, window - half + 1)
            chosen = np.zeros(len(halves), bool)
            for shift in range(window - half + 1):
                size = len(halves) - shift
                chosen[shift:] |= fits[:size] & (smallest[:size] == halves[shift:])
            at = np.flatnonzero(chosen)
            yield _settle(halves[at], np.zeros(len(at), np.int32), *_owners(words, doc, version, at), first_too=True)
            long = np.flatnonzero(np.diff(words.bounds) >= window)
            whole = run_hashes(words.hashes, words.bounds[long], words.bounds[long + 1])
            yield _settle(
                whole, np.diff(words.bounds)[long].astype(np.int32), doc[long], version[long], np.full(len(long), WHOLE), first_too=False
            )


def _marks(lists: pa.Array, first: int, after: int, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Words at the listed positions, and the rows whose list holds WHOLE."""
    part = lists.slice(first, after - first)
    marked = np.zeros(len(words.starts) + 1, bool)
    positions = part.flatten().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(part)), part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    single = positions != WHOLE
    marked[words.bounds[rows[single]] + positions[single]] = True
    whole = np.zeros(len(part), bool)
    whole[rows[~single]] = True
    return marked[:-1], whole


def _full_windows(batches: Iterator[pa.RecordBatch], half: int, window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, versions = _column(batch, "doc"), _column(batch, "version")
        for first, after, data, offsets in text_slices(batch.column("text")):
            words = find_words(data, offsets, NOT_SPACE)
            doc, version = docs[first:after], versions[first:after]
            suspect, whole = _marks(batch.column("suspects"), first, after, words)
            halves = window_hashes(words.hashes, half)
            smallest = _smallest_half(halves, window - half + 1)
            extended = np.zeros(len(halves), bool)
            for shift in range(window - half + 1):
                size = len(halves) - shift
                extended[:size] |= suspect[shift:] & (smallest[:size] == halves[shift:])
            extended &= words.left() >= window
            extended &= ~np.repeat(whole, np.diff(words.bounds))
            at = np.flatnonzero(extended)
            rest = window - half
            hashes = join_hashes(halves[at], halves[at + rest])
            proof = (mix(halves[at] ^ (halves[at + rest] << np.uint64(1))) >> np.uint64(33)).astype(np.int32)
            yield _settle(hashes, proof, *_owners(words, doc, version, at), first_too=False)
            rows = np.flatnonzero(whole)
            own = mix(doc[rows].view(np.uint64))
            yield _rows(own, np.zeros(len(rows)), np.full(len(rows), WHOLE), np.ones(len(rows), bool), doc[rows], version[rows])


def _neighbours(batches: Iterator[pa.RecordBatch], first_too: bool) -> Iterator[pa.RecordBatch]:
    """Reads rows sorted by window; the first row of the last window waits for the next batch."""
    names = list(_ROW_TYPES)
    waiting: dict[str, np.ndarray] = {}
    told = False
    for batch in batches:
        rows = {name: _column(batch, name) for name in names}
        if waiting:
            rows = {name: np.concatenate([waiting[name], rows[name]]) for name in names}
        size = len(rows["hash"])
        if not size:
            continue
        proof, pos = rows["place"] >> 32, (rows["place"] & 0xFFFFFFFF) + WHOLE
        new = np.ones(size, bool)
        new[1:] = (rows["hash"][1:] != rows["hash"][:-1]) | (proof[1:] != proof[:-1])
        first = np.maximum.accumulate(np.where(new, np.arange(size), 0))
        later = (rows["doc"] != rows["doc"][first]) | (rows["version"] != rows["version"][first]) | (pos != pos[first])
        out = rows["known"] | later
        if first_too:
            out[first[later & (pos != WHOLE)]] = True
        last = first[-1]
        out_last = bool(out[last]) or (told and last == 0)
        if told:
            out[0] = False
        waiting, told = {name: rows[name][last : last + 1] for name in names}, out_last
        found = rows["doc"][out], rows["version"][out], pos[out].astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["doc", "version", "pos"])


def _kept_words(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, after, data, offsets in text_slices(batch.column("text")):
            words = find_words(data, offsets, NOT_SPACE)
            repeat, whole = _marks(batch.column("repeats"), first, after, words)
            steps = np.zeros(len(repeat) + window + 1, np.int32)
            at = np.flatnonzero(repeat)
            steps[at] += 1
            steps[at + window] -= 1
            removed = np.cumsum(steps)[: len(repeat)] > 0
            removed |= np.repeat(whole, np.diff(words.bounds))
            totals = np.append(0, np.cumsum(removed))[words.bounds]
            n_removed, n_words = np.diff(totals), np.diff(words.bounds)
            raw, kept = data.tobytes(), []
            for row in range(after - first):
                own = raw[offsets[row] : offsets[row + 1]].split()
                if n_removed[row]:
                    gone = removed[words.bounds[row] : words.bounds[row + 1]]
                    own = [own[i] for i in np.flatnonzero(~gone)]
                kept.append(b" ".join(own).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").slice(first, after - first), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc", "n_words", "n_removed", "kept_text"],
            )
