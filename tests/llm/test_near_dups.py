"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np

from roadcast.llm.near_dups import common_shingles, drop_near_duplicates, keys_a_side, near_duplicates
from roadcast.llm.queries import near_duplicate_groups


def _shingles(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows, percent):
    sets = [(i, _shingles(t)) for i, t in rows]
    group = {i: i for i, _ in sets}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, (i, s) in enumerate(sets):
        for j, t in sets[:a]:
            both = len(s & t)
            if both and 100 * both >= percent * (len(s) + len(t) - both):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    return sorted((i, len(s), root(i), root(i) == i) for i, s in sets)


def test_matches_all_pairs(spark):
    rng = random.Random(11)
    rows = []
    for base in range(12):
        words = [f"b{base}x{rng.randrange(500)}" for _ in range(rng.choice((6, 40, 120, 400)))]
        for copy in range(60 if base == 0 else 6):
            changed = [w if rng.random() > 0.012 else f"n{rng.randrange(10**6)}" for w in words]
            rows.append((1000 - len(rows), " ".join(changed).upper() if copy % 3 == 0 else "\n".join(changed)))
    rows += [(2000, "one two"), (2001, "One\ttwo "), (2002, "one"), (2003, ""), (2004, None), (2005, " \n"),
             (2006, "a " * 5000), (2007, "a a a a a")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), percent=85)
    assert sorted(tuple(r) for r in found.collect()) == _expected(rows, 85)


def test_corpus_groups(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in near_duplicate_groups(spark, data_dir).collect()) == _expected(rows, 85)


def test_common_shingles_by_set_intersection():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 9000, n)).astype(np.uint64) for n in (0, 1, 5000, 7000, 300)]
    bounds = np.cumsum([0] + [len(s) for s in sets])
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    found = common_shingles(np.concatenate(sets), bounds)
    np.fill_diagonal(found, [len(s) for s in sets])
    assert found.tolist() == want
    assert keys_a_side(0.85) < keys_a_side(0.8)


def test_odd_rows_keep_their_columns(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "y"), (2, "a b c d e f", None), (None, "a b c d e f", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Dropped_ID string")
    assert sorted(r[2] for r in drop_near_duplicates(docs).collect()) == ["x", "y", "z"]
    assert near_duplicates(docs.limit(0)).count() == 0
