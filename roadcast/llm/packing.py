"""Packing of tokenised documents into few training sequences by linear grouping.

Lengths are whole numbers up to the sequence length, so their counts are a small table however many
documents there are, and the plan is made on that table: long pieces are rounded up within groups of equal
number, the best mix of sequence layouts for these few sizes is found by column generation, real lengths
then take the places of the rounded ones, and short pieces go where they fit best. Spark tokenises, numbers
the pieces within each length and gives every piece its place in the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.tokens import encoder, tokenizer_path, with_running_total
from roadcast.llm.words import slices
from roadcast.session import ship_package, stored

LONG_SHARE = 1 / 8
GROUPS = 24
WASTED_SHARE = 1 / 64

Layout = tuple[tuple[int, ...], int]


def _best_layout(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """How often to use each size so that a sequence is not overfull and its total value is largest."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = sizes <= room
        gain = np.where(fits, best[np.where(fits, room - sizes, 0)] + values, 0.0)
        k = int(gain.argmax())
        if gain[k] > best[room - 1] + 1e-12:
            best[room], choice[room] = gain[k], k
        else:
            best[room], choice[room] = best[room - 1], -1
    layout, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            layout[choice[room]] += 1
            room -= sizes[choice[room]]
    return layout, best[capacity]


def best_layouts(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Layouts and how often to use each, for the fewest sequences (fractions rounded down)."""
    basis = np.diag(capacity // sizes).astype(float)
    counts = counts + np.arange(1, len(sizes) + 1) * 1e-5  # no two ratios tie, so every exchange is a gain
    while True:
        inverse = np.linalg.inv(basis)
        used = inverse @ counts
        layout, value = _best_layout(sizes, np.maximum(inverse.sum(0), 0), capacity)
        if value <= 1 + 1e-7:
            break
        change = inverse @ layout
        ratio = np.where(change > 1e-9, used / np.maximum(change, 1e-9), np.inf)
        leaves = int(ratio.argmin())
        basis[:, leaves] = layout
    return [(basis[:, k].astype(np.int64), int(used[k] + 1e-7)) for k in range(len(sizes)) if used[k] >= 1]


def _round_up(counts: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut pieces, from the longest, into groups of equal number: the longest length of each, and its pieces."""
    ends = np.cumsum(counts[::-1])
    starts = ends[-1] * np.arange(groups) // groups
    sizes = len(counts) - 1 - np.searchsorted(ends, starts, "right")
    sizes, first = np.unique(sizes, return_index=True)  # groups of one length are one
    return sizes[::-1], np.diff(np.append(starts[first[::-1]], ends[-1])).astype(float)


def _longest(counts: np.ndarray, room: int) -> int:
    """The longest length that is left and fits, or 0."""
    found = np.flatnonzero(counts[:room + 1])
    return int(found[-1]) if len(found) else 0


def _long_pieces(counts: np.ndarray, capacity: int, groups: int) -> tuple[list[Layout], np.ndarray]:
    """Sequences of long pieces by linear grouping, and the counts of what they leave over.

    Each place of a layout takes the longest piece that its rounded length admits. The last place may also use
    what the real lengths before it fall short of the rounded ones. Sequences that stay emptier than
    ``WASTED_SHARE``, because no fitting length is left, are undone and their pieces left over. Every turn uses up
    a length or a layout, so the work depends on their numbers alone.
    """
    long = counts.copy()
    long[:int(capacity * LONG_SHARE) + 1] = 0
    long[capacity:] = 0
    left, out = counts - long, []
    if not long.any():
        return out, left
    sizes, amounts = _round_up(long, groups)
    for layout, times in best_layouts(sizes, amounts, capacity):
        places = np.repeat(sizes, layout).tolist()
        while times and long.any():
            rest, lengths = long.copy(), []
            for k, size in enumerate(places):
                length = _longest(rest, size if k < len(places) - 1 else capacity - sum(lengths))
                if length:
                    lengths.append(length)
                    rest[length] -= 1
            if not lengths:
                break
            used, number = np.unique(lengths, return_counts=True)
            same = int(min(times, (long[used] // number).min()))
            long[used] -= same * number
            times -= same
            if capacity - sum(lengths) <= capacity * WASTED_SHARE:
                out.append((tuple(lengths), same))
            else:
                left[used] += same * number
    return out, left + long


def plan_sequences(counts: np.ndarray, capacity: int, groups: int = GROUPS) -> list[Layout]:
    """Lay out pieces, given how many there are of each length, in few sequences: (lengths, number of sequences)."""
    layouts, left = _long_pieces(counts, capacity, groups)
    open_room: dict[int, list[Layout]] = {}
    rooms: list[int] = []

    def put(lengths: tuple[int, ...], times: int) -> None:
        room = capacity - sum(lengths)
        if room not in open_room:
            open_room[room] = []
            insort(rooms, room)
        open_room[room].append((lengths, times))

    for lengths, times in layouts:
        put(lengths, times)
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            k = bisect_left(rooms, length)
            lengths, times = ((), n) if k == len(rooms) else open_room[rooms[k]].pop()
            if k < len(rooms) and not open_room[rooms[k]]:
                del open_room[rooms.pop(k)]
            fit = min((capacity - sum(lengths)) // length, n)
            used = min(times, n // fit)
            put(lengths + (length,) * fit, used)
            n -= used * fit
            if lengths and times > used:
                put(lengths, times - used)
    return [x for found in open_room.values() for x in found]


def _pieces(path: str, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(1), 1 << 20):
                part = batch.slice(low, high - low)
                rows = []
                for doc, ids in zip(part.column(0).to_pylist(), encoder(path).encode(part.column(1).to_pylist())):
                    ids += end
                    first = (len(ids) // 4 - 1) % capacity + 1
                    start, stop, piece = 0, first, 0
                    while start < len(ids) // 4:
                        rows.append((doc, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                        start, stop, piece = stop, stop + capacity, piece + 1
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if k == 1 else pa.int64())
                                                  for k, c in enumerate(zip(*rows))],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def pack_documents(docs: DataFrame, capacity: int = 2048, end_id: int = 0, tokenizer: str | None = None,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Give every document a place in as few sequences of ``capacity`` tokens as linear grouping finds.

    A document's tokens are its text's ids and ``end_id``. Only longer ones are cut, into full pieces after
    a first one that may be shorter. Returns for each piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence.
    Sequences are filled from offset 0 without gaps. Null and empty texts have the end token alone. Rows with
    the same or a null id are packed as documents of their own. ``tokenizer`` is a tokenizers file, by default
    the one in TOKENIZER_DIR.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(f"`{id_column}`").cast("long"), F.col(f"`{text_column}`"))
    pieces = stored(texts.mapInArrow(_pieces(tokenizer_path(tokenizer), capacity, end_id),
                                     "doc_id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row.length] = row["count"]
    slots, sequence = [], 0
    for lengths, times in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, times, sequence, offset))
            offset += length
        sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    # slot k serves the pieces first[k], first[k] + 1, ... in order of length
    first = np.cumsum(table[:, 1]) - table[:, 1]
    shared = docs.sparkSession.sparkContext.broadcast((first, table[:, 2], table[:, 3]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, sequences, offsets = shared.value
        for batch in batches:
            number = batch.column(5).to_numpy()
            slot = np.searchsorted(first, number, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences[slot] + number - first[slot]), pa.array(offsets[slot])],
                [*batch.schema.names[:5], "sequence_id", "offset"])
    numbered = with_running_total(pieces.withColumn("one", F.lit(1).cast("long")),
                                  ["length", "doc_id", "piece", "ids_crc32"], "one", "number").drop("one")
    return numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                      "sequence_id long, offset long")
