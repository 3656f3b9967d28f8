"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadcast.llm import ranked_search as R
from roadcast.llm.queries import benchmark_sources

_LOWER = {c: c + 32 for c in range(65, 91)}


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))


def _expected(docs, items, top=10):
    counted = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in counted)
    total = sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counted:
            score = 0
            for t in _terms(text):
                if c[t]:
                    m = 25 + 75 * sum(c.values()) * n_docs // total
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (
                        1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def _found(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("small", [False, True])
def test_matches_full_scoring(spark, monkeypatch, small):
    if small:     # many groups of documents and several bundles
        monkeypatch.setattr(R, "_GROUP_TEXTS", 20)
        monkeypatch.setattr(R, "BUNDLE_ITEMS", 7)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["É", "the", "The", "x_y", "a-b"]
    weights = [1 / (k + 1) for k in range(len(words))]
    docs = [(i * 37 % 600, " ".join(rng.choices(words, weights, k=rng.choice([0, 3, 20, 90])))) for i in range(600)]
    docs += [(1000 + i, docs[5][1]) for i in range(40)] + [(2000, None), (2001, "..."), (2002, "w7 " * 3000)]
    items = [(i, " ".join(rng.choices(words, weights, k=rng.choice([1, 8, 30])))) for i in range(30)] + [
        (50, None), (51, "nowhere"), (52, "")]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = R.rank_documents(df, spark.createDataFrame(items, "item_id long, text string"))
    assert _found(got) == _expected(docs, items)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "blue sky", 0), (1, "blue sky", 0), (None, "blue sky", 0), (2, "red", 0)],
                                 "doc_id long, text string, score int")
    items = spark.createDataFrame([(7, "blue"), (7, "sky"), (None, "red")], "item_id long, text string")
    got = R.rank_documents(docs, items).collect()
    assert sorted((r.item_id or 0, r.rank, r.doc_id) for r in got if r.item_id) == [(7, 1, 1), (7, 2, 1), (7, 3, None)]
    assert [(r.rank, r.doc_id) for r in got if r.item_id is None] == [(1, 2)]
    assert R.rank_documents(docs.limit(0), items).count() == 0
    assert R.rank_documents(docs, items.limit(0)).count() == 0


def test_corpus(spark, data_dir):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{data_dir}/{name}.parquet").select(F.col(key), "text").collect()]
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert _found(benchmark_sources(spark, data_dir)) == _expected(docs, items)
