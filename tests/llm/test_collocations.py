"""Collocations against a direct count of all phrases."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from roadcast.llm import collocations as C
from roadcast.llm.hash_filter import hash_filter
from roadcast.llm.queries import collocations

_LOWER = {c: c + 32 for c in range(65, 91)}


def _expected(rows, support=30, top=2000):
    counts, words = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        found = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", (text or "").translate(_LOWER)):
            piece = [w for w in re.split(r"[ \t]+", piece) if w]
            words[lang] += len(piece)
            for size in range(1, 5):
                found.update(tuple(piece[i:i + size]) for i in range(len(piece) - size + 1))
    out = []
    for lang, found in counts.items():
        common = {p: a for p, a in found.items() if len(p) > 1 and a >= support}
        covered = {}
        for p, a in common.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    covered[p[i:i + size]] = max(covered.get(p[i:i + size], 0), a)
        ranked = []
        for p, a in common.items():
            if 100 * covered.get(p, 0) >= 80 * a:
                continue
            score, _, left, right = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                        for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def test_matches_direct_count(spark, monkeypatch):
    monkeypatch.setattr(C, "_HELD_COUNTS", 500)
    monkeypatch.setattr(C, "_HELD_BYTES", 5_000)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(40)] + ["É", "Ab", "aB", "x\x0by", "\x1f"]
    sayings = [" ".join(rng.choices(words, k=n)) for n in (2, 3, 4, 4, 5, 7)]
    rows = []
    for _ in range(1500):
        parts = [rng.choice(sayings) if rng.random() < 0.4 else rng.choice(words) for _ in range(rng.randrange(12))]
        rows.append((rng.choice([" ", "  ", "\t", ", ", ".", "\n"]).join(parts), rng.choice(["en", "en", "en", "fr", None])))
    rows += [("a " * 5000, "en"), ("", "de"), (None, "en"), ("to be " * 40, "und")]
    df = spark.createDataFrame(rows, "text string, lang string").repartition(11)
    want = _expected(rows)
    assert len(want) > 20
    assert sorted(tuple(r) for r in C.find_collocations(df).collect()) == want
    few = sorted(tuple(r) for r in C.find_collocations(df, support=90, per_language=5).collect())
    assert few == _expected(rows, 90, 5)


def test_empty_tables_and_extra_columns(spark):
    df = spark.createDataFrame([("a b " * 40, "en", 1, 2)], "text string, lang string, n int, score int")
    assert sorted(r.phrase for r in C.find_collocations(df).collect()) == ["a b a b", "b a b a"]
    assert C.find_collocations(df.limit(0)).count() == 0


def test_candidates_can_reach_the_support(spark):
    # eight shards of one partition each: "a b" fills one shard's part of 30, "c d" has 30 in one, "e f" 4 or 3 in each
    texts = [(k, "e f. " * (4 if k < 6 else 3) + ("a b. " * 4 + "c d. " * 30 if k == 2 else "")) for k in range(8)]
    docs = spark.createDataFrame(texts, "k int, text string").repartitionByRange(8, "k").select(
        "text", F.lit("en").alias("lang"))
    assert docs.select(F.spark_partition_id()).distinct().count() == 8
    phrases = C._Phrases(pa.array(["c d. e f"]), pa.array(["en"]))
    want = phrases.of_size(2)[1].view(np.int64).tolist()
    assert sorted(r.key for r in C._mine(docs, 30, (2,), None).collect()) == sorted(want)


def test_filter_keeps_every_member(spark):
    hashes = spark.range(3000).select(F.xxhash64("id").alias("h"))
    member = np.array([r.h for r in hashes.collect()], np.int64).view(np.uint64)
    passed = hash_filter(hashes, "h", 20)
    assert passed(member).all()
    assert passed(member * np.uint64(3)).mean() < 0.02
    few, twice = (hash_filter(hashes, "h", 15, twice=t) for t in (False, True))
    assert twice(member).all()
    assert twice(member * np.uint64(3)).mean() < 0.5 * few(member * np.uint64(3)).mean()


def test_corpus(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("text", "lang").collect()]
    assert sorted(tuple(r) for r in collocations(spark, data_dir).collect()) == _expected(rows)
