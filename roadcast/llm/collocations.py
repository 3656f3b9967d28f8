"""Word sequences that occur together far more often than their parts alone, mined shard by shard.

A phrase that reaches the wanted count in the whole corpus reaches a proportional part of it in at least one shard.
So each shard is mined on its own at that lower count, the phrases found in any shard are the candidates, and one
more pass over all texts counts the candidates exactly. Where a phrase was not found, it stayed below the lower count;
candidates that miss the wanted count even with the most they can have there are dropped before that pass. Pairs of
words are mined first; longer phrases only need to be counted where all their pairs are candidates.

Shards are groups of input partitions: their number is fixed, so the lower count stays meaningful on a corpus of any
size, and Spark spreads each shard's counts over all executors. Only hashes are shuffled until the final count.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast.llm.hash_filter import HashFilter, hash_filter
from roadcast.llm.memory import releasing
from roadcast.llm.words import IS_SPACE, mix, slice_binary, slices, split_words, text_bytes, word_hashes
from roadcast.session import ship_package, stored

SHARDS = 8
LONGEST = 4
_HELD_COUNTS = 1_000_000
_HELD_BYTES = 12 << 20
_BATCH_ROWS = 50_000
_FILTER_BITS = 25
_BASE = np.uint64(0x9E3779B97F4A7C15)
# no phrase reaches over these characters
_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[IS_SPACE | _ENDS] = 32


class _Phrases:
    """The words of some texts, lower-cased and with one space between them, and a hash for every phrase."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        data, bounds = text_bytes(texts)
        ends = np.concatenate([[0], np.cumsum(_ENDS[data])])
        plain = _PLAIN[data]
        gap = plain == 32
        kept = np.ones(len(plain), bool)
        kept[1:] = ~(gap[1:] & gap[:-1])
        places = np.concatenate([[0], np.cumsum(kept)])
        words = split_words(plain, bounds)
        text = np.repeat(np.arange(len(texts)), words.per_text)
        self.text = plain[kept]
        self.start, self.end = places[words.start], places[words.end]
        # texts and ends of pieces both count up, so their sum tells pieces apart
        self.piece = ends[words.start] + text
        codes = languages.dictionary_encode()
        seeds = [int.from_bytes(hashlib.blake2b(str(name).encode(), digest_size=8).digest()) for name in
                 codes.dictionary.to_pylist()]
        self.languages = codes.dictionary
        self.language = codes.indices.to_numpy(zero_copy_only=False)[text]
        self.seed = np.array(seeds or [0], np.uint64)[self.language]
        self.hashes = word_hashes(plain, words)

    def of_size(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all phrases of ``size`` words within one piece."""
        n = max(0, len(self.hashes) - size + 1)
        at = np.flatnonzero(self.piece[:n] == self.piece[size - 1:])
        total = self.seed[at] + np.uint64(size)
        for k in range(size):
            total *= _BASE
            total += self.hashes[at + k]
        return at, mix(total)

    def longer(self, size: int, pairs: HashFilter) -> tuple[np.ndarray, np.ndarray]:
        """The same, for phrases whose pairs of neighbouring words all pass the filter."""
        first, keys = self.of_size(2)
        good = np.zeros(len(self.hashes) + LONGEST, bool)
        good[first[pairs(keys)]] = True
        at, keys = self.of_size(size)
        fits = np.logical_and.reduce([good[at + k] for k in range(size - 1)])
        return at[fits], keys[fits]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[_Phrases]:
    for batch in batches:
        for low, high in slices(batch.column(0), 1 << 19):
            yield _Phrases(batch.column(0)[low:high], batch.column(1)[low:high])


def _sums(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, where each occurs first, and its total."""
    found, first, owner = np.unique(keys, return_index=True, return_inverse=True)
    return found, first, np.bincount(owner, counts, len(found)).astype(np.int64)


def _mine(docs: DataFrame, support: int, sizes: tuple[int, ...], pairs: HashFilter | None) -> DataFrame:
    """Hashes of the phrases that reach their part of ``support`` in some shard and can reach ``support`` in all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0

        def counts() -> Iterator[pa.RecordBatch]:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            yield from pa.table([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"]).to_batches(_BATCH_ROWS)

        for phrases in _read(batches):
            for size in sizes:
                _, keys = phrases.longer(size, pairs) if pairs else phrases.of_size(size)
                held.append(keys)
                n_held += len(keys)
            if n_held > _HELD_COUNTS:
                yield from counts()
                held, n_held = [], 0
        if n_held:
            yield from counts()

    counted = docs.mapInArrow(releasing(run), "key long, n long").withColumn("shard", F.spark_partition_id() % SHARDS)
    totals = counted.groupBy("key", "shard").agg(F.sum("n").alias("n"))
    unseen = math.ceil(support / SHARDS) - 1  # the most that a phrase has in a shard where it is not found
    found = totals.where(F.col("n") > unseen).groupBy("key").agg(F.sum(F.col("n") - unseen).alias("above"))
    return found.where(F.col("above") + SHARDS * unseen >= support).select("key")


def _count(docs: DataFrame, pairs: HashFilter, longer: HashFilter) -> DataFrame:
    """How often all words and all candidates occur, by language."""

    def table(phrases: _Phrases, keys: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> tuple:
        keys, first, n = _sums(keys)
        at, sizes = at[first], sizes[first]
        low, high = phrases.start[at], phrases.end[at + sizes - 1]
        cuts = np.concatenate([[0], np.cumsum(high - low)])
        text = phrases.text[np.arange(cuts[-1]) + np.repeat(low - cuts[:-1], high - low)]
        names = phrases.languages.take(pa.array(phrases.language[at]))
        return keys, n, pa.table({"lang": names, "phrase": slice_binary(text, cuts), "size": pa.array(sizes, pa.int32())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_bytes = [], 0

        def counts() -> Iterator[pa.RecordBatch]:
            _, first, n = _sums(np.concatenate([k for k, _, _ in held]), np.concatenate([n for _, n, _ in held]))
            rows = pa.concat_tables([t for _, _, t in held]).take(first)
            yield from rows.append_column("n", pa.array(n)).to_batches(_BATCH_ROWS)

        for phrases in _read(batches):
            found = [phrases.of_size(1)]
            at, keys = phrases.of_size(2)
            passed = pairs(keys)
            found.append((at[passed], keys[passed]))
            for size in range(3, LONGEST + 1):
                at, keys = phrases.longer(size, pairs)
                passed = longer(keys)
                found.append((at[passed], keys[passed]))
            sizes = np.repeat(np.arange(1, LONGEST + 1), [len(at) for at, _ in found])
            held.append(table(phrases, np.concatenate([k for _, k in found]), np.concatenate([at for at, _ in found]),
                              sizes))
            n_bytes += held[-1][2].nbytes + 16 * len(held[-1][0])
            if n_bytes > _HELD_BYTES:
                yield from counts()
                held, n_bytes = [], 0
        if held:
            yield from counts()

    counted = docs.mapInArrow(releasing(run), "lang string, phrase binary, size int, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def find_collocations(docs: DataFrame, support: int = 30, per_language: int = 2000, text: str = "text",
                      language: str = "lang") -> DataFrame:
    """The best phrases of two to four words in each language: ``lang, rank, phrase, a, l, r, n, score``.

    A-Z count as a-z. Phrases don't reach over ``. , ; : ! ?`` or line ends, and count ``a`` times, overlaps included;
    they need ``support`` occurrences. Cut in two, a phrase scores ``2,000,000 a / (l + r)``, rounded down, where its
    parts occur ``l`` and ``r`` times; the lowest-scoring cut counts, the first one if several do. Phrases that lie
    within a longer one which occurs at least 80 % as often are left out. ``n`` is the language's number of words.
    Ranks follow the score, then ``a``, then the phrase's bytes. Texts without a language count as ``und``; null and
    empty texts hold no phrases. Repeated rows count each time. Hashes are 64 bits long; the final counts are those
    of the phrases' texts.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(f"`{text}`").alias("text"),
                       F.coalesce(F.col(f"`{language}`").cast("string"), F.lit("und")).alias("lang"))
    pairs = hash_filter(_mine(docs, support, (2,), None), "key", _FILTER_BITS, twice=True)
    longer = hash_filter(_mine(docs, support, tuple(range(3, LONGEST + 1)), pairs), "key", _FILTER_BITS, twice=True)
    counted = stored(_count(docs, pairs, longer).where((F.col("n") >= support) | (F.col("size") == 1)), "phrases")
    totals = counted.where("size = 1").groupBy("lang").agg(F.sum("n").alias("words"))
    known = counted.where(F.col("n") >= support).select("lang", F.col("phrase").cast("string").alias("phrase"), "size", "n")
    phrases = known.where("size > 1").withColumnRenamed("n", "a")
    words = F.split("phrase", " ")

    def part(low: Column | int, size: Column | int) -> Column:
        return F.array_join(F.slice(words, low, size), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "size", "a", "k", part(1, F.col("k")).alias("left"),
        part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    scored = cuts.withColumn("score", F.expr(
        "(cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0))) div (cast(l as decimal(19,0)) + r)"))
    lowest = scored.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = phrases.where("size > 2").select(
        "lang", F.col("a").alias("outer"), words.alias("words"),
        F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("inner_size"), "size")
    inner = inner.withColumn("low", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("inner_size") + 1))).select(
        "lang", F.array_join(F.slice("words", F.col("low"), F.col("inner_size")), " ").alias("phrase"), "outer")
    inner = inner.groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    kept = lowest.join(inner, ["lang", "phrase"], "left").where(
        F.col("outer").isNull() | (F.expr("cast(100 as decimal(3,0)) * cast(outer as decimal(19,0))")
                                   < F.expr("cast(80 as decimal(2,0)) * cast(a as decimal(19,0))")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= per_language)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), "cut.score"))
