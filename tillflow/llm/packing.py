"""Pack documents into as few training sequences of a fixed length as possible.

Documents become token ids, closed by an end mark.  Only those longer than a sequence are
cut, from the end, so that all their pieces but the first fill a sequence alone.

For the rest, minimum bin slack: each sequence takes the fullest combination of pieces that
fits, found by a dynamic programme over the lengths that are left.  A whole number with one
bit for each total holds the totals that can be reached.  The longest piece left always goes
in, as it is the hardest to place later.  Pieces of the same length are alike, so the plan
needs only their number by length, however many documents there are, and a combination is
repeated as long as there are pieces for it.  The plan fits on one machine at any size of the
corpus; the pieces find their places in it by their number among those of the same length.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.llm.numbering import number_within
from tillflow.llm.rows import parts
from tillflow.llm.token_counts import SPLIT


def _encoder(ranks: bytes, special: Mapping[str, int]) -> Callable[[str], np.ndarray]:
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=dict(special))
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


def cut_into_pieces(docs: DataFrame, ranks_file: str, end_id: int, length: int = 1024, special: Mapping[str, int] | None = None, text_col: str = "text") -> DataFrame:
    """The token ids of each document, in pieces of at most ``length``.

    The text gives way to ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers); other columns are repeated, and must not have these
    names.  NULL and empty texts have the end mark alone.  ``special`` names strings that are
    tokens by themselves.  ``ranks_file`` holds byte-pair ranks, read once on the driver.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    special = dict(special or {})
    kept = [f for f in docs.schema.fields if f.name != text_col]
    schema = StructType([*kept]).add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")
    if len(set(schema.names)) < len(schema.names):
        raise ValueError("the table has a column piece, start, length or ids already")
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(ranks.value, special)
        for batch in parts(batches):
            rows, numbers, starts, pieces = [], [], [], []
            for row, text in enumerate(batch.column(text_col)):
                ids = encode(text.as_py() or "").astype("<u4").tobytes() + end
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % length + 1, total + 1, length)]
                for number, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    numbers.append(number)
                    starts.append(start)
                    pieces.append(ids[4 * start : 4 * stop])
            columns = [batch.column(f.name).take(pa.array(rows, pa.int64())) for f in kept]
            sizes = pa.array([len(p) // 4 for p in pieces], pa.int64())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()), sizes, pa.array(pieces, pa.binary())], names=schema.names)

    return docs.mapInArrow(run, schema)


def fullest(counts: Mapping[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best; ``counts`` says how many there are.

    Lengths are added until the room can be filled or none is left, those first that hold most
    of the tokens, so that no length is left over in large numbers at the end.
    """
    lengths, reached = [], [1]
    within = (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), key=lambda n: (-n * counts[n], n)):
        totals, some, add = reached[-1], min(counts[length], room // length), 1
        while some > 0:
            add = min(add, some)
            totals |= (totals << (length * add)) & within
            some, add = some - add, 2 * add
        lengths.append(length)
        reached.append(totals)
        if totals >> room:
            break
    total, chosen = reached[-1].bit_length() - 1, {}
    for length, before in zip(reversed(lengths), reversed(reached[:-1])):
        while not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def plan_sequences(counts: Mapping[int, int], room: int) -> list[tuple[int, dict[int, int]]]:
    """The combinations of lengths, in order, each with the number of sequences that take it."""
    left, plan = {length: n for length, n in counts.items() if n}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest({length: n for length, n in left.items() if n}, room - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[length] // n for length, n in chosen.items())
        for length, n in chosen.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
        plan.append((times, chosen))
    return plan


def place_pieces(pieces: DataFrame, room: int = 1024, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence of ``room`` tokens.

    The pieces of a sequence follow each other from offset 0 without a gap.  Lengths run from
    1 to ``room``; others raise an error.  All columns pass, but must not have the new names.
    The rows are written and sorted, so leave out what can be joined later.
    """
    if {"sequence_id", "offset"} & set(pieces.columns):
        raise ValueError("the table has a column sequence_id or offset already")
    placed = number_within(pieces.select(F.struct("*").alias("row"), F.col(length_col).alias("length")), ["length"])
    counts = {row[0]: row[1] for row in placed.groupBy("length").agg(F.count(F.lit(1))).limit(room + 1).collect()}
    if any(length is None or not 0 < length <= room for length in counts):
        raise ValueError(f"pieces must have 1 to {room} tokens")
    slots, taken, first = [], dict.fromkeys(counts, 0), 0
    for times, chosen in plan_sequences(counts, room):
        offset = 0
        for length, n in chosen.items():
            slots.append((length, taken[length], n, first, offset))
            taken[length] += times * n
            offset += length * n
        first += times
    # One row for each length in each combination: their number depends on the room alone.
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    plan = pieces.sparkSession.sparkContext.broadcast(table)
    schema = StructType([placed.schema["row"]]).add("sequence_id", "long").add("offset", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, starts, uses, firsts, offsets = plan.value.T
        # Length and number in one value, so that one search finds the combination.
        keys = lengths * (1 << 50) + starts
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False).astype(np.int64)
            place = batch.column("place").to_numpy(zero_copy_only=False)
            at = np.searchsorted(keys, length * (1 << 50) + place, side="right") - 1
            turn, within = np.divmod(place - starts[at], uses[at])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(firsts[at] + turn), pa.array(offsets[at] + within * length)], names=schema.names)

    return placed.select("row", "length", "place").mapInArrow(run, schema).select("row.*", "sequence_id", "offset")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves, from placed pieces with their ``ids``: ``sequence_id``, ``length`` and ``ids``."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))


def special_tokens(definition_file: str) -> dict[str, int]:
    """Strings that are tokens by themselves, from a vocabulary file of the ``tokenizers`` library."""
    with open(definition_file, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def vocabulary_files(folder: str, name: str) -> tuple[str, dict[str, int]]:
    """The file of ranks and the special tokens of a vocabulary that is kept in both formats."""
    return os.path.join(folder, f"{name}.tiktoken"), special_tokens(os.path.join(folder, f"{name}.json"))
