"""Approximate nearest neighbours with one vantage-point tree for each shard of the vectors.

A vantage-point tree splits vectors by their distance to one of them. By the triangle inequality a half can
be skipped if the query is further from the border than from its worst neighbour so far. A factor relaxes
this test: above one, more is skipped and neighbours may be missed; at one, the search is exact. Cosine
similarity is searched as the distance of unit vectors, which keeps the order and obeys the inequality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast.session import ship_package, stored

SHARD_VECTORS = 16384
QUERY_BLOCK = 1024
LEAF_VECTORS = 256
_SLACK = 1e-9


@dataclass
class Node:
    """Vectors of a leaf, or a vantage point, a distance, and the nearer and further halves."""

    rows: np.ndarray
    border: float = 0.0
    near: Node | None = field(default=None, repr=False)
    far: Node | None = field(default=None, repr=False)


def build_tree(units: np.ndarray, rows: np.ndarray) -> Node:
    """Split rows of unit vectors at the median distance to one of them until a leaf's size is reached."""
    if len(rows) <= LEAF_VECTORS:
        return Node(rows)
    distance = _distances(units[rows], units[rows[len(rows) // 2]][None])[:, 0]
    border = float(np.median(distance))
    inside = distance <= border
    if inside.all():  # too many equal vectors to split
        return Node(rows)
    return Node(rows[len(rows) // 2:len(rows) // 2 + 1], border, build_tree(units, rows[inside]),
                build_tree(units, rows[~inside]))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


class Search:
    """The nearest vectors found so far for a block of queries."""

    def __init__(self, ids: np.ndarray, units: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int, factor: float):
        self.ids, self.units, self.queries, self.own, self.k, self.factor = ids, units, queries, own, k, factor
        self.score = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), len(ids))  # places of vectors, which are in order of their ids

    def visit(self, node: Node, asked: np.ndarray) -> None:
        if not len(asked):
            return
        if node.near is None:
            self._compare(node.rows, asked)
            return
        distance = _distances(self.queries[asked], self.units[node.rows])[:, 0]
        inside = distance <= node.border
        for first, second, these in ((node.near, node.far, inside), (node.far, node.near, ~inside)):
            self.visit(first, asked[these])
            worst = np.sqrt(np.maximum(2 - 2 * np.maximum(self.score[asked[these], -1], -1), 0))
            gap = np.abs(distance[these] - node.border)
            self.visit(second, asked[these][gap * self.factor <= worst + _SLACK])

    def _compare(self, rows: np.ndarray, asked: np.ndarray) -> None:
        # rounded, so that equal vectors tie whatever the order of the sums
        score = np.round(self.queries[asked] @ self.units[rows].T, 12)
        score[self.own[asked][:, None] == self.ids[rows]] = -np.inf
        keep = min(self.k, len(rows))
        # everything as near as the k-th competes, so that ties go to smaller ids
        least = np.maximum(np.partition(score, -keep, 1)[:, -keep], self.score[asked, -1]) - _SLACK
        query, row = np.nonzero((score >= least[:, None]) & np.isfinite(score))
        all_query = np.concatenate((np.repeat(np.arange(len(asked)), self.k), query))
        all_score = np.concatenate((self.score[asked].ravel(), score[query, row]))
        all_found = np.concatenate((self.found[asked].ravel(), rows[row]))
        order = np.lexsort((all_found, -all_score, all_query))
        start = np.searchsorted(all_query[order], np.arange(len(asked)))
        best = order[start[:, None] + np.arange(self.k)]
        self.score[asked], self.found[asked] = all_score[best], all_found[best]


def _units(values: np.ndarray) -> np.ndarray:
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each two rows."""
    return (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))


def _pack(key: str):
    """Put a group's vectors into one row of bytes."""
    def run(table: pa.Table) -> pa.Table:
        order = np.argsort(table["id"].to_numpy(), kind="stable")
        values = table["vector"].combine_chunks()
        matrix = values.flatten().to_numpy().reshape(len(values), -1)[order]
        return pa.table({key: table[key][:1], "width": table["width"][:1],
                         f"{key}_ids": pa.array([table["id"].to_numpy()[order].astype("<i8").tobytes()], pa.binary()),
                         f"{key}_vectors": pa.array([matrix.astype("<f8").tobytes()], pa.binary())})
    return run


def _search(k: int, factor: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, tree = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if (row["shard"], row["width"]) != last:
                    ids = np.frombuffer(row["shard_ids"], "<i8")
                    vectors = np.frombuffer(row["shard_vectors"], "<f8").reshape(len(ids), -1)
                    units = _units(vectors)
                    last, tree = (row["shard"], row["width"]), build_tree(units, np.arange(len(ids)))
                own = np.frombuffer(row["block_ids"], "<i8")
                queries = np.frombuffer(row["block_vectors"], "<f8").reshape(len(own), -1)
                search = Search(ids, units, _units(queries), own, k, factor)
                search.visit(tree, np.arange(len(own)))
                query, rank = np.nonzero(np.isfinite(search.score))
                place = search.found[query, rank]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[query]), pa.array(ids[place]), pa.array(_cosine(queries[query], vectors[place]))],
                    ["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, factor: float = 1.0,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest cosine similarity to each query, among all rows but the query's own.

    ``is_query`` selects the queries from the table. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, the cosine in double precision; ties go to the smaller id. With fewer other vectors than ``k``,
    all are returned. Rows with a null id take no part, nor do vectors that are null, empty or zero or hold a
    null or non-finite number. Only vectors of equal length are compared. Of rows that share an id, each is a
    candidate, but not for a query with that id.

    Shards hold a bounded number of vectors; each block of queries is sent to every shard.
    """
    ship_package(vectors.sparkSession)
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.select(F.col(f"`{id_column}`").cast("long").alias("id"), vector.alias("vector"),
                             whole.alias("whole"), F.exists(vector, lambda x: x != 0).alias("some"),
                             is_query.alias("asks")).where("id is not null and whole and some")
              .select("id", "vector", "asks", F.size("vector").alias("width")))
    n = usable.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = n[0] // SHARD_VECTORS + 1, n[1] // QUERY_BLOCK + 1
    place = F.xxhash64("id", "vector")
    schema = "{0} long, width int, {0}_ids binary, {0}_vectors binary"
    shard = stored(usable.withColumn("shard", F.pmod(place, F.lit(shards))).groupBy("shard", "width")
                   .applyInArrow(_pack("shard"), schema.format("shard")), "shards")
    block = (usable.where("asks").withColumn("block", F.pmod(place, F.lit(blocks))).groupBy("block", "width")
             .applyInArrow(_pack("block"), schema.format("block")))
    asked = block.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    found = (asked.join(shard, ["shard", "width"]).select("shard", "width", "shard_ids", "shard_vectors", "block_ids",
                                                          "block_vectors")
             .mapInArrow(_search(k, factor), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
