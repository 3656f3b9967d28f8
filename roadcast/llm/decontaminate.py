"""Documents that hold items of a benchmark, found by size-partitioned MinHash containment search.

A short item inside a long document has a tiny Jaccard similarity with it, so documents aren't sketched.
Instead each item is known by its minhashes, the shingles that come first in a random order: a document that
contains enough of an item may lack only so many of its shingles, and hardly all minhashes are among them.
Items are partitioned by size. The size decides how many minhashes a partition needs for the wanted
containment, and which documents are large enough to hold its items. Candidates are confirmed by counting
shingles exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.near_dups import full_sets, shingle_sets
from roadcast.llm.words import mix, slices
from roadcast.session import ship_package, stored

INDEX_SHINGLES = 1_000_000
MISSED_ITEMS = 1e-6
_FILTER_BITS = 20


def minhashes_needed(size: int, percent: int, missed: float = MISSED_ITEMS) -> int:
    """Minhashes of an item of ``size`` shingles so that a document with ``percent`` of them rarely has none.

    Small items get one more than a document may lack, so none of them is missed.
    """
    lacking = size * (100 - percent) // 100
    chance, count = 1.0, 0
    while chance > missed:
        chance *= max(lacking - count, 0) / (size - count)
        count += 1
    return count


class ContainmentIndex:
    """The minhashes of a bounded number of items, by size partition, and their full sets to confirm."""

    def __init__(self, items: list[tuple[int, bytes]], percent: int):
        self.percent = percent
        self.ids = [i for i, _ in items]
        self.sets = [np.frombuffer(s, np.uint64) for _, s in items]
        partitions: dict[int, list[int]] = {}
        for k, shingles in enumerate(self.sets):
            partitions.setdefault(len(shingles).bit_length(), []).append(k)
        self.partitions = []
        self.possible = np.zeros(1 << _FILTER_BITS, bool)
        for bits, members in sorted(partitions.items()):
            count = max(minhashes_needed(size, percent) for size in {len(self.sets[k]) for k in members})
            kept = [self.sets[k][np.argsort(mix(self.sets[k]))[:count]] for k in members]
            hashes = np.concatenate(kept)
            owners = np.repeat(members, [len(h) for h in kept])
            order = np.argsort(hashes, kind="stable")
            self.partitions.append((1 << (bits - 1), hashes[order], owners[order]))
            self.possible[(hashes & np.uint64(len(self.possible) - 1)).astype(np.int64)] = True

    def search(self, texts: pa.Array) -> list[tuple[int, int, int]]:
        """(text's place, item's place, shingles in common) for every text that contains enough of an item."""
        sets, bounds = shingle_sets(texts)
        at = np.flatnonzero(self.possible[(sets & np.uint64(len(self.possible) - 1)).astype(np.int64)])
        text = np.searchsorted(bounds, at, "right") - 1
        size = np.diff(bounds)[text]
        pairs = set()
        for least, hashes, owners in self.partitions:
            fits = 100 * size >= self.percent * least
            low = np.searchsorted(hashes, sets[at[fits]])
            count = np.searchsorted(hashes, sets[at[fits]], "right") - low
            # places of all equal entries: a range for each hit
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            pairs.update(zip(np.repeat(text[fits], count).tolist(), owners[entry].tolist()))
        found = []
        for k, item in sorted(pairs):
            common = len(np.intersect1d(sets[bounds[k]:bounds[k + 1]], self.sets[item], assume_unique=True))
            if 100 * common >= self.percent * len(self.sets[item]):
                found.append((k, item, common))
        return found


def _indexes(items: DataFrame, percent: int, id_column: str, text_column: str) -> Iterator[ContainmentIndex]:
    """Indexes that together hold all items, each of about ``INDEX_SHINGLES`` at most, so each can be broadcast."""
    named = items.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    sets = stored(named.where("id is not null").mapInArrow(full_sets, "id long, shingles binary")
                  .where("octet_length(shingles) > 0"), "items")
    total = sets.agg(F.sum(F.octet_length("shingles"))).first()[0] or 0
    blocks = total // (8 * INDEX_SHINGLES) + 1
    for block in range(blocks):
        rows = sets.where(F.pmod(F.xxhash64("id", "shingles"), F.lit(blocks)) == block).collect()
        yield ContainmentIndex(sorted((r.id, bytes(r.shingles)) for r in rows), percent)


def contained_items(docs: DataFrame, items: DataFrame, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and an item of which it has ``percent`` or more of the five-word shingles.

    Returns ``doc_id``, ``item_id``, ``n_common`` and ``n_shingles`` (the item's). An item of fewer than five
    words matches only a text of exactly these words, for otherwise common phrases would match. Items with a
    null id or without words match nothing, nor do null and empty texts. Repeated rows give repeated pairs.
    An item just at the threshold is missed with a chance of one in a million.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(f"`{id_column}`").cast("long"), F.col(f"`{text_column}`"))
    context, found = docs.sparkSession.sparkContext, None
    for index in _indexes(items, percent, item_id, item_text):
        shared = context.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for low, high in slices(batch.column(1), 1 << 20):
                    part, index = batch.slice(low, high - low), shared.value
                    rows = index.search(part.column(1))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array([r[0] for r in rows], pa.int64())),
                         pa.array([index.ids[r[1]] for r in rows], pa.int64()),
                         pa.array([r[2] for r in rows], pa.int64()),
                         pa.array([len(index.sets[r[1]]) for r in rows], pa.int64())],
                        ["doc_id", "item_id", "n_common", "n_shingles"])
        part = texts.mapInArrow(run, "doc_id long, item_id long, n_common long, n_shingles long")
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, percent: int = 80, text_column: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that contain no item, by the rules of ``contained_items``; rows and columns are unchanged."""
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    for index in _indexes(items, percent, item_id, item_text):
        shared = context.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index(text_column))
                for low, high in slices(texts, 1 << 20):
                    clean = np.ones(high - low, bool)
                    clean[[r[0] for r in shared.value.search(texts.slice(low, high - low))]] = False
                    yield batch.slice(low, high - low).filter(pa.array(clean))
        docs = docs.mapInArrow(run, docs.schema)
    return docs
