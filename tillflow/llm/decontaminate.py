"""Find benchmark texts inside training documents with an FM-index per shard.

The benchmark is the stated query set.  It is cut into word windows, and blocks of it that
fit in memory are sent to all tasks, one pass over the documents for each block.  A task
indexes its documents shard by shard:

* A word that no benchmark text has can't be inside an occurrence, and neither can a run of
  fewer words than the shortest window.  Both are left out, so the index holds the few
  stretches that matter.
* The shard's suffixes are sorted by prefix doubling, which gives the Burrows-Wheeler
  transform; a wavelet matrix answers how often a word stands before a place in it.
* All windows are searched backwards at once, word by word.  Found rows are traced to
  sampled suffix positions, and the found spans are merged for each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.llm.word_arrays import ALPHANUMERIC, find_words, text_slices
from tillflow.session import stage

#: Text of a shard, and of a block of the benchmark, in bytes.
SHARD_BYTES = 1 << 20
BLOCK_BYTES = 16 << 20
#: Every so many positions of a shard are kept to trace rows back to.
SAMPLE_STEP = 16


class FMIndex:
    """Backward search over whole-number symbols; 0 separates sequences and matches nothing."""

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        order = self._suffix_order(symbols)
        self.last = symbols[order - 1]
        self.smaller = np.searchsorted(np.sort(symbols), np.arange(int(symbols.max()) + 2))
        self.bits = max(1, int(symbols.max()).bit_length())
        self.ones, self.zeros, level = [], [], self.last
        for bit in reversed(range(self.bits)):
            high = (level >> bit & 1).astype(bool)
            self.ones.append(np.append(0, np.cumsum(high, dtype=np.int32)))
            self.zeros.append(self.size - int(self.ones[-1][-1]))
            level = np.concatenate([level[~high], level[high]])
        self.sampled = (order % SAMPLE_STEP == 0) | (self.last == 0)
        self.order = np.where(self.sampled, order, -1)

    @staticmethod
    def _suffix_order(symbols: np.ndarray) -> np.ndarray:
        """Suffixes in order; separators come first and differ from each other by position."""
        size = len(symbols)
        breaks = symbols == 0
        rank = np.where(breaks, np.cumsum(breaks), symbols + size).astype(np.int64)
        reach = 0
        while True:
            follow = np.append(rank[reach:], np.zeros(reach, np.int64)) if reach else np.zeros(size, np.int64)
            order = np.lexsort((follow, rank)) if reach else np.argsort(rank, kind="stable")
            a, b = rank[order], follow[order]
            place = np.cumsum(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
            rank = np.empty(size, np.int64)
            rank[order] = place
            if place[-1] == size:
                return order
            reach = max(1, 2 * reach)

    def _before(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before its row."""
        start = np.zeros_like(row)
        for level, bit in enumerate(reversed(range(self.bits))):
            high = (symbol >> bit & 1).astype(bool)
            ones, zeros = self.ones[level], self.zeros[level]
            a, b = ones[row], ones[start]
            row = np.where(high, zeros + a, row - a)
            start = np.where(high, zeros + b, start - b)
        return row - start

    def search(self, windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows are rows, filled from the right; returns (window, first row, row after the last)."""
        alive = np.arange(len(windows))
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), self.size)
        found = []
        for step in range(1, windows.shape[1] + 1):
            symbol = windows[alive, -step]
            known = symbol < len(self.smaller) - 1
            alive, low, high, symbol = alive[known], low[known], high[known], symbol[known]
            low, high = (self.smaller[symbol] + self._before(symbol, x) for x in (low, high))
            some = low < high
            alive, low, high = alive[some], low[some], high[some]
            ended = lengths[alive] == step
            found.append((alive[ended], low[ended], high[ended]))
            alive, low, high = alive[~ended], low[~ended], high[~ended]
        return tuple(np.concatenate([f[i] for f in found]) for i in range(3))

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the suffixes in these rows of the sorted order."""
        out, back = np.empty(len(rows), np.int64), np.arange(len(rows))
        steps = 0
        while len(rows):
            here = self.sampled[rows]
            out[back[here]] = self.order[rows[here]] + steps
            rows, back = rows[~here], back[~here]
            symbol = self.last[rows]
            rows = self.smaller[symbol] + self._before(symbol, rows)
            steps += 1
        return out


@dataclass
class Block:
    """Windows of some benchmark texts, as word numbers from 1."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    #: items[bounds[i]:bounds[i + 1]] have window i.
    items: list[str | None]
    bounds: np.ndarray


def benchmark_block(texts: list[str | None], ids: list[str | None], window: int) -> Block | None:
    """None if no text has a word."""
    cut: dict[tuple[int, ...], list[str | None]] = {}
    for first, after, data, offsets in text_slices(pa.array(texts, pa.string())):
        words = find_words(data, offsets, ALPHANUMERIC, fold_case=True)
        hashes = words.hashes.tolist()
        for row in range(after - first):
            own = hashes[words.bounds[row] : words.bounds[row + 1]]
            for i in range(max(1, len(own) - window + 1) if own else 0):
                cut.setdefault(tuple(own[i : i + window]), []).append(ids[first + row])
    if not cut:
        return None
    vocabulary = np.unique(np.array([h for w in cut for h in w], np.uint64))
    lengths = np.array([len(w) for w in cut])
    windows = np.zeros((len(cut), window), np.int64)
    windows[np.arange(window) >= window - lengths[:, None]] = 1 + np.searchsorted(vocabulary, np.array([h for w in cut for h in w], np.uint64))
    items = [list(dict.fromkeys(own)) for own in cut.values()]
    bounds = np.append(0, np.cumsum([len(own) for own in items]))
    return Block(vocabulary, windows, lengths, [i for own in items for i in own], bounds)


def search_shard(data: np.ndarray, offsets: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and all occurrences as rows (text, first word, word after the last, window)."""
    words = find_words(data, offsets, ALPHANUMERIC, fold_case=True)
    n_words = np.diff(words.bounds)
    none = np.zeros((0, 4), np.int64)
    at = np.searchsorted(block.vocabulary, words.hashes)
    at[at == len(block.vocabulary)] = 0
    known = block.vocabulary[at] == words.hashes
    # Runs of known words inside one text.
    edge = np.ones(len(known) + 1, bool)
    edge[1:-1] = known[1:] != known[:-1]
    edge[words.bounds] = True
    cuts = np.flatnonzero(edge)
    runs = (np.diff(cuts) >= block.lengths.min()) & known[cuts[:-1]] if len(known) else np.zeros(0, bool)
    if not runs.any():
        return n_words, none
    starts, sizes = cuts[:-1][runs], np.diff(cuts)[runs]
    slots = np.append(0, np.cumsum(sizes + 1))
    origin = np.repeat(starts - slots[:-1], sizes + 1) + np.arange(slots[-1])
    symbols = np.zeros(slots[-1], np.int64)
    inside = np.ones(slots[-1], bool)
    inside[slots[1:] - 1] = False
    symbols[inside] = at[origin[inside]] + 1
    index = FMIndex(symbols)
    window, low, high = index.search(block.windows, block.lengths)
    if not len(window):
        return n_words, none
    counts = high - low
    rows = np.repeat(low - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())
    window = np.repeat(window, counts)
    first = origin[index.locate(rows)]
    text = np.searchsorted(words.bounds, first, "right") - 1
    first = first - words.bounds[text]
    return n_words, np.stack([text, first, first + block.lengths[window], window], 1)


def _merged(spans: np.ndarray) -> list[dict[str, int]]:
    """(first, after) rows as spans that don't touch."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.append(True, spans[1:, 0] > reach[:-1])
    ends = np.append(reach[:-1][new[1:]], reach[-1])
    return [{"first": int(a), "after": int(b)} for a, b in zip(spans[new, 0], ends)]


_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())]))


def _search(batches: Iterator[pa.RecordBatch], block: Block) -> Iterator[pa.RecordBatch]:
    """Adds the block's finds to the columns n_words, spans and items."""
    for batch in batches:
        n_words = np.zeros(batch.num_rows, np.int64)
        spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
        for first, _, data, offsets in text_slices(batch.column("text"), SHARD_BYTES):
            own, found = search_shard(data, offsets, block)
            n_words[first : first + len(own)] = own
            found = found[np.argsort(found[:, 0], kind="stable")]
            texts, begin = np.unique(found[:, 0], return_index=True)
            for text, a, b in zip(texts.tolist(), begin, np.append(begin[1:], len(found))):
                row = first + text
                before = np.array([(s["first"], s["after"]) for s in spans[row]], np.int64).reshape(-1, 2)
                spans[row] = _merged(np.concatenate([before, found[a:b, 1:3]]))
                named = {i for w in np.unique(found[a:b, 3]) for i in block.items[block.bounds[w] : block.bounds[w + 1]]}
                items[row] = sorted(named.union(items[row]) - {None})
        columns = {"row": batch.column("row"), "text": batch.column("text"), "n_words": pa.array(n_words), "spans": pa.array(spans, _SPANS), "items": pa.array(items, pa.list_(pa.string()))}
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[Block]:
    """Reads the benchmark partition by partition, so the driver holds a block at a time."""
    texts, ids, size = [], [], 0
    for item, text in benchmark.select(benchmark[id_col].cast("string"), benchmark[text_col].cast("string")).toLocalIterator():
        texts.append(text)
        ids.append(item)
        size += len(text or "")
        if size >= BLOCK_BYTES:
            if block := benchmark_block(texts, ids, window):
                yield block
            texts, ids, size = [], [], 0
    if block := benchmark_block(texts, ids, window):
        yield block


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    columns: list[str],
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """One row for each row of ``docs``: ``row`` (a struct of the named ``columns``),
    ``n_words``, ``spans`` and ``items``.

    Words are runs of ASCII digits and letters and of all characters beyond ASCII, with A-Z
    taken as a-z.  A benchmark text is found where ``window`` of its words stand one after
    the other, or all of them if it has fewer.  ``spans`` are the found stretches of the
    document, merged, as word numbers from 0 (``first`` inside, ``after`` outside);
    ``items`` are the ids of the found texts as sorted strings.

    NULL and empty texts have no words; benchmark texts without a word are found nowhere.  A
    benchmark text without an id is found, but not named.  An empty benchmark finds
    nothing.  Repeated documents each get their row, and repeated items are named once.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in columns]).alias("row"),
        docs[text_col].cast("string").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<first: bigint, after: bigint>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    schema = StructType(rows.schema.fields)
    blocks = iter(_blocks(benchmark, item_id_col, item_text_col, window))
    # Without a benchmark the words are counted all the same.
    first = next(blocks, None) or Block(np.zeros(1, np.uint64), np.full((1, 1), 2), np.ones(1, np.int64), [None], np.array([0, 1]))
    sent = None
    for block in chain([first], blocks):
        if sent:
            # Written between blocks, so that neither the tasks nor the driver hold all of them.
            rows = stage(rows, "benchmark_block")
            sent.destroy()
        sent = docs.sparkSession.sparkContext.broadcast(block)
        rows = rows.mapInArrow(lambda batches, sent=sent: _search(batches, sent.value), schema)
    return rows.drop("text")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents in which no benchmark text is found, with all their columns."""
    found = find_benchmark_passages(docs, benchmark, docs.columns, window=window)
    return found.where(F.size("spans") == 0).select("row.*")
