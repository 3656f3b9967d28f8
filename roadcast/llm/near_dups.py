"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

A document's signature is two small collections of keys, each key made of a few minhashes. A table key is
any pair of one key from either collection, so m keys a side serve m * m tables: the minhashes to compute
grow with the square root of the number of tables. Documents that share a table key are candidates. Each is
compared on full sets with the first document of its tables, in blocks of bounded size that also compare
their other documents. That joins most copies into groups; where one block can't hold all documents of a
table, those of different groups are then compared across blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.llm.columns import free_name
from roadcast.llm.memory import release_memory, releasing
from roadcast.llm.words import (binary_values, mix, slice_binary, slices, split_words, text_bytes, window_hashes,
                                word_hashes)
from roadcast.operators.components import connected_components
from roadcast.session import ship_package, stored

SHINGLE_WORDS = 5
MINHASHES_A_KEY = 3
MISSED_LINKS = 1e-4
# documents that are compared at once: at most about this many, with this many shingles in all
BLOCK_DOCS = 256
BLOCK_SHINGLES = 400_000
_COLUMNS = 4096
_LARGE_BLOCK = 1 << 20


def keys_a_side(threshold: float, missed: float = MISSED_LINKS) -> int:
    """Keys in each collection so that a pair at the threshold shares no table with chance ``missed`` at most."""
    return math.ceil(math.log(missed / 2) / math.log(1 - threshold ** MINHASHES_A_KEY))


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, end to end, and each text's bounds.

    Shingles are runs of five words, with A-Z read as a-z. A text with fewer words has one shingle, all its
    words; a text without words has none.
    """
    data, bounds = text_bytes(column)
    words = split_words(data, bounds)
    hashes = word_hashes(data, words, fold_case=True)
    _, text, found = window_hashes(hashes, words, SHINGLE_WORDS)
    for size in range(1, SHINGLE_WORDS):
        if (words.per_text == size).any():
            _, short, whole = window_hashes(hashes, words, size)
            alone = words.per_text[short] == size
            text, found = np.append(text, short[alone]), np.append(found, whole[alone])
    found = found[np.argsort(text, kind="stable")]
    ends = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=len(column)))))
    first = np.ones(len(found), bool)
    for low, high in zip(ends[:-1], ends[1:]):
        found[low:high].sort()
    first[1:] = found[1:] != found[:-1]
    first[ends[:-1][ends[:-1] < len(found)]] = True
    return found[first], np.concatenate(([0], np.cumsum(first)))[ends]


def _sketches(sides: int):
    """A function for batches of (id, text): set size, a digest of the set, and the signature's keys."""
    seeds = mix(np.arange(1, 4 * sides * MINHASHES_A_KEY + 1))
    factors, offsets = np.split(seeds, 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(1), 1 << 20):
                part = batch.slice(low, high - low)
                sets, bounds = shingle_sets(part.column(1))
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                keys = np.zeros((len(sizes), 2 * sides), np.uint64)
                digests = np.zeros((len(sizes), 2), np.uint64)
                if len(full):
                    starts = bounds[:-1][full]
                    for k in range(2 * sides):
                        key = np.full(len(full), k, np.uint64)
                        for j in range(k * MINHASHES_A_KEY, (k + 1) * MINHASHES_A_KEY):
                            least = np.minimum.reduceat((sets ^ offsets[j]) * (factors[j] | np.uint64(1)), starts)
                            key = mix(key + least)
                        keys[full, k] = key
                    for k in range(2):
                        digests[full, k] = np.add.reduceat(mix(sets + offsets[k]), starts)
                ends = np.arange(0, keys.size + 1, 2 * sides, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.array(sizes.astype(np.int64)),
                     *[pa.array(digests[:, k].view(np.int64)) for k in range(2)],
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))],
                    ["id", "n_shingles", "digest1", "digest2", "keys"])
    return run


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole shingle set of each text as bytes."""
    for batch in batches:
        for low, high in slices(batch.column(1), 1 << 20):
            part = batch.slice(low, high - low)
            sets, bounds = shingle_sets(part.column(1))
            yield pa.RecordBatch.from_arrays([part.column(0).cast(pa.int64()), slice_binary(sets, bounds)],
                                             ["id", "shingles"])


def common_shingles(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Size of the intersection of any two different sets, as a matrix; the diagonal has no meaning."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    order = np.argsort(sets, kind="stable")
    ordered = sets[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[:len(sets)]
    count = np.diff(np.append(np.flatnonzero(new), len(sets)))
    column = np.repeat(np.cumsum(count > 1) - 1, count)
    shared = np.repeat(count > 1, count)
    owner, column = owner[order][shared], column[shared]
    total = np.zeros((n, n), np.float32)
    for low in range(0, column[-1] + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, (low, low + _COLUMNS))
        has = np.zeros((n, min(_COLUMNS, column[-1] + 1 - low)), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        total += has @ has.T
    return total.astype(np.int64)


def _link_block(percent: int):
    """A function for the documents of one block or two: confirmed links that connect what is linked there."""
    def run(table: pa.Table) -> pa.Table:
        sets, bounds = binary_values(table["shingles"], "<u8")
        ids, sizes = table["id"].to_numpy(), np.diff(bounds)
        both = common_shingles(sets, bounds)
        linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
        waiting, links = np.ones(len(ids), bool), []
        while waiting.any():
            reached = [int(np.argmax(waiting))]
            waiting[reached[0]] = False
            while reached:
                at = reached.pop()
                new = np.flatnonzero(linked[at] & waiting)
                waiting[new] = False
                reached += new.tolist()
                links += [(ids[at], ids[k]) for k in new]
        left, right = zip(*links) if links else ((), ())
        if sets.nbytes > _LARGE_BLOCK:
            del table, sets, both, linked
            release_memory()
        return pa.table({"left": pa.array(left, pa.int64()), "right": pa.array(right, pa.int64())})
    return run


def _neighbourhoods(classes: DataFrame, sides: int) -> DataFrame:
    """Each document ``first`` that is the smallest of a table, with the documents of all such tables.

    Any two documents that share a table key are in one neighbourhood. Returns ``id``, ``n_shingles`` and ``first``.
    """
    keys = classes.select("id", "n_shingles", F.posexplode("keys").alias("place", "key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    found = (keys.join(shared, "key", "left_semi").groupBy("id", "n_shingles")
             .agg(F.collect_list(F.when(F.col("place") < sides, F.col("key"))).alias("one"),
                  F.collect_list(F.when(F.col("place") >= sides, F.col("key"))).alias("two")))
    tables = (found.select("id", "n_shingles", "two", F.explode("one").alias("one"))
              .select("id", "n_shingles", "one", F.explode("two").alias("two"))
              .select("id", "n_shingles", F.xxhash64("one", "two").alias("pair")))
    first = tables.groupBy("pair").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return stored(tables.join(first, "pair").select("id", "n_shingles", "first").distinct(), "neighbourhoods")


def _blocks(where: Column | None = None) -> Column:
    """How many blocks the documents of a group need, or those that meet a condition."""
    shingles = F.col("n_shingles") if where is None else F.when(where, F.col("n_shingles"))
    return F.ceil(F.greatest(F.count(shingles) / BLOCK_DOCS, F.coalesce(F.sum(shingles), F.lit(0)) / BLOCK_SHINGLES))


def _with_first(near: DataFrame) -> DataFrame:
    """Blocks in which the documents of a neighbourhood meet its first document."""
    sizes = near.groupBy("first").agg(_blocks().alias("blocks"))
    others = near.where("id != first").join(sizes, "first").select(
        "id", "first", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("low"))
    firsts = sizes.select(F.col("first").alias("id"), "first",
                          F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("low"))
    return others.unionByName(firsts).withColumn("high", F.col("low"))


def _with_others(near: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of blocks for neighbourhoods of several blocks whose documents are not all in one group yet.

    The largest group of a neighbourhood is not compared with itself.
    """
    large = near.groupBy("first").agg(_blocks().alias("blocks")).where("blocks > 1").select("first")
    grouped = near.join(large, "first").join(groups, F.col("id") == F.col("node"), "left").select(
        "id", "n_shingles", "first", F.coalesce("component", "id").alias("group"))
    kinds = grouped.groupBy("first", "group").agg(F.count("*").alias("n"))
    split = kinds.groupBy("first").agg(F.max(F.struct("n", "group"))["group"].alias("main"), F.count("*").alias("kinds"))
    members = stored(grouped.join(split.where("kinds > 1"), "first").select(
        "id", "n_shingles", "first", (F.col("group") == F.col("main")).alias("main")), "split")
    sizes = members.groupBy("first").agg(_blocks(~F.col("main")).alias("rest"), _blocks(F.col("main")).alias("mains"))
    place = F.xxhash64("id")
    block = F.when(F.col("main"), F.col("rest") + F.pmod(place, F.col("mains"))).otherwise(F.pmod(place, F.col("rest")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("rest") + F.col("mains") - 1))
    return (members.join(sizes, "first").withColumn("block", block).withColumn("other", other)
            .where("block != other and least(block, other) < rest")
            .select("id", "first", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))


def _links(texts: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between the documents of each block."""
    blocks = stored(blocks, "blocks")
    sets = texts.join(blocks, "id", "left_semi").mapInArrow(releasing(full_sets), "id long, shingles binary")
    return (sets.join(blocks, "id").groupBy("first", "low", "high")
            .applyInArrow(_link_block(percent), "left long, right long"))


def near_duplicates(docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Links count across chains: a group is a connected component. Returns ``doc_id``, ``n_shingles`` (size of
    the set), ``component_id`` (smallest id in the group) and ``kept`` (whether the row has that id), one row
    for each row of the table. A pair of different sets exactly at the threshold is missed with a chance of
    1 in 10,000, more similar ones less; links that are found are exact, and equal sets are always linked.
    Documents with fewer than five words are compared as one shingle; null, empty and blank texts have no
    shingles and are groups of their own. Rows that share an id share a group; rows with a null id are
    compared with nothing and kept.
    """
    ship_package(docs.sparkSession)
    sides = keys_a_side(percent / 100)
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    sketches = stored(texts.mapInArrow(releasing(_sketches(sides)), "id long, n_shingles long, digest1 long, digest2 long, "
                                                         "keys array<long>"), "sketches")
    same = ["n_shingles", "digest1", "digest2"]
    classes = (sketches.where("n_shingles > 0 and id is not null").groupBy(*same)
               .agg(F.min("id").alias("id"), F.any_value("keys").alias("keys")))
    near = _neighbourhoods(classes, sides)
    near_first = connected_components(_links(texts, _with_first(near), percent), "left", "right")
    more = _links(texts, _with_others(near, near_first), percent)
    groups = connected_components(more.unionByName(near_first.toDF("left", "right")), "left", "right")
    members = (classes.select(*same, "id").join(groups, F.col("id") == F.col("node"), "left")
               .select(*same, F.coalesce("component", "id").alias("component_id")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return (sketches.drop("keys").join(members, same, "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, with all its columns.

    Rows that repeat a kept id stay, as does every row with a null id.
    """
    found = near_duplicates(docs, percent, id_column, text_column)
    dropped = found.where(~F.col("kept")).select(F.col("doc_id").alias(free_name(docs, "dropped_id"))).distinct()
    return docs.join(dropped, F.col(f"`{id_column}`") == dropped[dropped.columns[0]], "left_anti")
