"""Removal of long passages that an earlier document already has.

Fixed-block anchors find the passages. Every document is cut into non-overlapping blocks of a little more
than half a window; any repeated window covers one whole block of the document it repeats. So the blocks
are an index, probed with every rolling run of the same length, and only text around a hit is compared at
full window length. Joined windows give the maximal repeats.

Texts are dealt into groups of a few megabytes. Groups put questions (hashes they hold) to buckets of the
hash space and get answers back, each hash once from each group, however many copies of it the group has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.columns import free_name, schema_with, text_size, without
from roadcast.llm.words import (binary_values, slice_binary, split_words, text_bytes, window_hashes,
                                word_hashes)
from roadcast.session import ship_package

GROUP_BYTES = 2 << 20
BUCKET_BYTES = 8 << 20
_LAST = np.iinfo(np.int64).max


class _Runs:
    """Equal values of an array brought together."""

    def __init__(self, values: np.ndarray):
        self.order = np.argsort(values, kind="stable")
        ordered = values[self.order]
        new = np.ones(len(values), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        self.start = np.flatnonzero(new)
        self.value = ordered[self.start]
        self.length = np.diff(np.append(self.start, len(values)))

    def reduce(self, how: np.ufunc, values: np.ndarray) -> np.ndarray:
        """One value for each run."""
        return how.reduceat(values[self.order], self.start) if len(self.start) else values[:0]

    def spread(self, values: np.ndarray) -> np.ndarray:
        """A value of each run back at the places of its members."""
        out = np.empty(len(self.order), values.dtype)
        out[self.order] = np.repeat(values, self.length)
        return out


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash, in ascending order with it."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _cuts(buckets: np.ndarray) -> np.ndarray:
    """Where the bucket changes in an ascending array, with both ends."""
    return np.concatenate(([0], np.flatnonzero(np.diff(buckets)) + 1, [len(buckets)])) if len(buckets) else np.zeros(1, int)


class _Finder:
    """The steps over groups and buckets; all are deterministic, so a lost task can be run again."""

    def __init__(self, window: int, buckets: int, names: tuple[str, str, str]):
        self.window, self.buckets = window, buckets
        self.block = (window + 1) // 2
        self.id, self.text, self.group = names

    def _read(self, table: pa.Table):
        data, bounds = text_bytes(table[self.text])
        words = split_words(data, bounds)
        ids = table[self.id].cast(pa.int64()).fill_null(_LAST).to_numpy()
        return data, bounds, words, word_hashes(data, words), ids

    def _blocks(self, words, hashes) -> tuple[np.ndarray, _Runs, np.ndarray]:
        """Rolling runs of block length: their places, their distinct hashes, and flags for each hash."""
        at, text, found = window_hashes(hashes, words, self.block)
        runs = _Runs(found)
        aligned = runs.reduce(np.logical_or, (at - words.first[text]) % self.block == 0)
        several = runs.reduce(np.minimum, text) != runs.reduce(np.maximum, text)
        return at, runs, aligned.astype(np.uint32) | several.astype(np.uint32) << np.uint32(1)

    def ask_blocks(self, table: pa.Table) -> pa.Table:
        """For each bucket, the group's distinct block-length runs: 30 bits of hash and the two flags."""
        _, _, words, hashes, _ = self._read(table)
        _, runs, flags = self._blocks(words, hashes)
        entries = (runs.value & np.uint64((1 << 30) - 1)).astype(np.uint32) << np.uint32(2) | flags
        buckets = _bucket(runs.value, self.buckets)
        cuts = _cuts(buckets)
        return pa.table({"grp": pa.array(np.full(len(cuts) - 1, table[self.group][0].as_py())),
                         "bucket": pa.array(buckets[cuts[:-1]]), "entries": slice_binary(entries, cuts)})

    @staticmethod
    def answer_blocks(table: pa.Table) -> pa.Table:
        """Mark entries that are a block of one document and also stand in another one."""
        entries, bounds = binary_values(table["entries"], "<u4")
        runs = _Runs(entries >> np.uint32(2))
        flags = runs.reduce(np.bitwise_or, entries & np.uint32(3))
        anchors = runs.spread(((runs.length > 1) | (flags & 2 > 0)) & (flags & 1 > 0))
        return pa.table({"grp": table["grp"], "bucket": table["bucket"],
                         "anchors": slice_binary(anchors.astype(np.uint8), bounds)})

    def ask_windows(self, table: pa.Table, answers: pa.Table) -> pa.Table:
        """Around the anchors, the group's distinct windows and the smallest document id with each."""
        if not len(table):
            return pa.table({"grp": pa.array([], pa.int64()), "bucket": pa.array([], pa.int64()),
                             "hashes": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())})
        _, _, words, hashes, ids = self._read(table)
        at, runs, _ = self._blocks(words, hashes)
        marked = np.zeros(len(runs.value), bool)
        buckets = _bucket(runs.value, self.buckets)
        anchors, bounds = binary_values(answers["anchors"], "u1")
        lows = np.searchsorted(buckets, answers["bucket"].to_numpy())
        for low, start, end in zip(lows, bounds[:-1], bounds[1:]):
            marked[low:low + end - start] = anchors[start:end]
        before = np.zeros(len(hashes) + 1, np.int64)
        before[1 + at] = runs.spread(marked)
        np.cumsum(before, out=before)
        at, text, found = window_hashes(hashes, words, self.window)
        near = before[at + self.window - self.block + 1] > before[at]
        runs = _Runs(found[near])
        least = runs.reduce(np.minimum, ids[text[near]])
        buckets = _bucket(runs.value, self.buckets)
        cuts = _cuts(buckets)
        return pa.table({"grp": pa.array(np.full(len(cuts) - 1, table[self.group][0].as_py())),
                         "bucket": pa.array(buckets[cuts[:-1]]), "hashes": slice_binary(runs.value, cuts),
                         "ids": slice_binary(least, cuts)})

    @staticmethod
    def answer_windows(table: pa.Table) -> pa.Table:
        """Return each group's windows that a smaller document id of another group also has."""
        hashes, bounds = binary_values(table["hashes"], "<u8")
        ids, _ = binary_values(table["ids"], "<i8")
        runs = _Runs(hashes)
        repeated = runs.spread(runs.reduce(np.minimum, ids)) < ids
        kept = np.concatenate(([0], np.cumsum(repeated)))[bounds]
        return pa.table({"grp": table["grp"], "hashes": slice_binary(hashes[repeated], kept)})

    def cut(self, table: pa.Table, answers: pa.Table) -> pa.Table:
        """Remove every word that a repeated window covers, with the white space after it."""
        if not len(table):
            return table.drop([self.group]).append_column("n_words", pa.array([], pa.int64())).append_column(
                "n_removed", pa.array([], pa.int64()))
        data, bounds, words, hashes, ids = self._read(table)
        at, text, found = window_hashes(hashes, words, self.window)
        runs = _Runs(found)
        elsewhere = np.isin(runs.value, binary_values(answers["hashes"], "<u8")[0])
        repeated = (ids[text] > runs.spread(runs.reduce(np.minimum, ids[text]))) | runs.spread(elsewhere)
        change = np.zeros(len(hashes) + 1, np.int64)
        change[at[repeated]] += 1
        change[at[repeated] + self.window] -= 1
        removed = np.cumsum(change)[:-1] > 0
        after = np.append(words.start[1:], len(data))
        last = words.first[1:][words.per_text > 0] - 1
        after[last] = bounds[1:][words.per_text > 0]
        change = np.zeros(len(data) + 1, np.int8)
        change[words.start[removed]] += 1
        change[after[removed]] -= 1
        keep = np.cumsum(change, dtype=np.int8)[:-1] == 0
        places = np.concatenate(([0], np.cumsum(keep)))[bounds]
        texts = slice_binary(data[keep], places).cast(pa.string())
        old = table[self.text].combine_chunks()
        counts = np.concatenate(([0], np.cumsum(removed)))[words.first]
        at = table.column_names.index(self.text)
        return (table.set_column(at, self.text, pc.if_else(pc.is_valid(old), texts, pa.scalar(None, pa.string())))
                .drop([self.group]).append_column("n_words", pa.array(words.per_text.astype(np.int64)))
                .append_column("n_removed", pa.array(np.diff(counts))))


def remove_repeats(docs: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut from each text every word inside a run of ``window`` words that a smaller document id also has.

    Returns the table's rows and columns with the shortened texts, ``n_words`` (before) and ``n_removed``;
    columns with these two names are replaced. Runs are judged on the texts as they came, so the smallest
    id always keeps its copy. Kept words keep the white space that follows them; texts without repeats
    are unchanged. Rows with one id don't count as repeats of each other; a null id counts as the largest.
    Null and empty texts stay as they are, with no words. An empty table gives an empty table.
    """
    ship_package(docs.sparkSession)
    docs = without(docs, "n_words", "n_removed")
    size = text_size(docs, text_column)
    group = free_name(docs, "text_group")
    groups = size // GROUP_BYTES + 1
    dealt = docs.withColumn(group, F.pmod(F.xxhash64(F.col(f"`{id_column}`")), F.lit(groups)))
    # about one entry of 4 bytes for each word, and a word for each 6 bytes of text
    finder = _Finder(window, int(size * 4 / 6 // BUCKET_BYTES) + 16, (id_column, text_column, group))

    blocks = dealt.groupBy(group).applyInArrow(lambda t: finder.ask_blocks(t), "grp long, bucket long, entries binary")
    anchors = blocks.groupBy("bucket").applyInArrow(finder.answer_blocks, "grp long, bucket long, anchors binary")
    windows = (dealt.groupBy(group).cogroup(anchors.groupBy("grp"))
               .applyInArrow(lambda t, a: finder.ask_windows(t, a), "grp long, bucket long, hashes binary, ids binary"))
    repeated = windows.groupBy("bucket").applyInArrow(finder.answer_windows, "grp long, hashes binary")
    schema = schema_with(docs, n_words="long", n_removed="long")
    return dealt.groupBy(group).cogroup(repeated.groupBy("grp")).applyInArrow(lambda t, a: finder.cut(t, a), schema)
