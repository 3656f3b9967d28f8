"""Connected components against a plain union of sets."""

import random

from roadcast.operators.components import connected_components


def _expected(edges):
    parent = {x: x for e in edges if e[0] != e[1] for x in e}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {(x, root(x)) for x in parent}


def test_chains_stars_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3), (40, 39)]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    rows = edges + edges[:5] + [(None, 5)]
    found = connected_components(spark.createDataFrame(rows, "a long, b long"), "a", "b").collect()
    assert sorted(tuple(r) for r in found) == sorted(_expected(edges))


def test_text_nodes_and_no_edges(spark):
    found = connected_components(spark.createDataFrame([("b", "a"), ("b", "c")], "a string, b string"), "a", "b")
    assert {tuple(r) for r in found.collect()} == {("a", "a"), ("b", "a"), ("c", "a")}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
