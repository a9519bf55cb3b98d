"""Words of many texts as numpy arrays.

Arrow hands a batch of texts to Python as one block of UTF-8 bytes with offsets.
The functions here find word bounds and hash words and word windows over that
block at once, so a task spends its time in numpy instead of in Python loops.

Texts are taken in slices of about ``SLICE_BYTES``: the working arrays hold several
numbers a byte, and slices keep them in the processor's cache and a task's memory
small.  A text longer than a slice is a slice of its own, whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def byte_class(pattern_bytes: bytes) -> np.ndarray:
    """256 booleans: which byte values belong to a word."""
    table = np.zeros(256, bool)
    table[np.frombuffer(pattern_bytes, np.uint8)] = True
    return table


#: Everything but the space and the five control characters from tab to carriage return.
NOT_SPACE = byte_class(bytes(b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D))
#: ASCII digits and letters and every byte of a character beyond ASCII.
ALPHANUMERIC = byte_class(bytes(b for b in range(256) if b >= 0x80 or chr(b).isalnum()))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, row offsets into them) of successive slices.

    NULL texts have no bytes.
    """
    column = column.cast(pa.large_string()).fill_null("")
    rows = len(column)
    if not rows:
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset : column.offset + rows + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        after = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        after = min(after, rows)
        yield first, after, data[offsets[first] : offsets[after]], offsets[first : after + 1] - offsets[first]
        first = after


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    """base**0 ... base**(count - 1), modulo 2**64; kept for the next slice."""
    have = _powers.get(base)
    if have is None or len(have) < count:
        steps = np.full(max(count, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if count <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:count]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A value for each run ``values[start:end]``, the same wherever the run stands."""
    totals = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_of(_MULTIPLIER, len(values)), out=totals[1:])
    return mix((totals[ends] - totals[starts]) * _powers_of(_INVERSE, len(values) + 1)[starts])


@dataclass
class Words:
    """The words of one slice of texts.

    ``starts`` and ``ends`` are byte positions, ``bounds[i]:bounds[i + 1]`` are the words
    of text ``i`` and ``hashes`` has a 64-bit value for each word's bytes.
    """

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def left(self) -> np.ndarray:
        """For each word, the number of words from it to the end of its text."""
        counts = np.diff(self.bounds)
        return np.repeat(self.bounds[1:], counts) - np.arange(len(self.starts))


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, fold_case: bool = False) -> Words:
    """Words are runs of ``word_bytes`` inside one text; ``fold_case`` hashes A-Z as a-z."""
    inside = word_bytes[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1]) if len(data) else None
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    runs = inside[cuts[:-1]] if len(data) else np.zeros(0, bool)
    starts, ends = cuts[:-1][runs], cuts[1:][runs]
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
    return Words(starts, ends, np.searchsorted(starts, offsets), run_hashes(values, starts, ends))


def join_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A value for two windows that stand one after the other (or overlap by a fixed count)."""
    return mix(first * np.uint64(_MULTIPLIER) + (second ^ (second >> np.uint64(29))))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A value for each run of ``length`` words, built by doubling.

    The result is as long as the input; the last ``length - 1`` values are zero and those
    that cross the end of a text mean nothing (see :meth:`Words.left`).
    """
    reach, out = 1, hashes
    while reach < length:
        step = min(reach, length - reach)
        wider = np.zeros_like(out)
        if len(out) > step:
            wider[:-step] = join_hashes(out[:-step], out[step:])
        out, reach = wider, reach + step
    return out
