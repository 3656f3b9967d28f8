"""Vector search against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadcast.llm import vptree
from roadcast.llm.vptree import Search, build_tree, nearest_neighbours


def _rows(n=900):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(n, 8)) + 2 * rng.normal(size=(6, 8))[rng.integers(0, 6, n)]
    values[40:60] = values[40]
    return values


def _brute(values, ids, queries, k):
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    out = {}
    for q in queries:
        score = np.round(unit @ unit[q], 12)
        score[q] = -np.inf
        out[int(ids[q])] = [int(ids[i]) for i in np.lexsort((ids, -score))[:k]]
    return out


def test_exact_at_factor_one(spark):
    values = _rows()
    odd = [(5000, None), (5001, []), (5002, [0.0] * 8), (5003, [float("nan")] + [1.0] * 7), (5004, [None] + [1.0] * 7),
           (5005, [1.0, 2.0]), (None, [1.0] * 8), (5010, [float("inf")] + [1.0] * 7)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)] + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == _brute(values, np.arange(len(values)), range(0, len(values), 50), 5)
    assert nearest_neighbours(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


@pytest.mark.parametrize("factor, least", [(1.0, 1.0), (1.25, 0.9)])
def test_recall_of_relaxed_pruning(monkeypatch, factor, least):
    monkeypatch.setattr(vptree, "LEAF_VECTORS", 32)
    values, ids = _rows(3000), np.arange(3000)
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    asked = np.arange(0, 3000, 50)
    search = Search(ids, unit, unit[asked], asked, 5, factor)
    search.visit(build_tree(unit, ids), np.arange(len(asked)))
    want = _brute(values, ids, asked, 5)
    hits = sum(len(set(f.tolist()) & set(want[int(q)])) for q, f in zip(asked, search.found))
    assert hits >= least * 5 * len(asked)
