"""Observation-level views of the point tables, and a skew-safe top-k helper.

An observation is one incident item of one poll: a distinct
``(zone, polled_at, item_pos)``. Point rows repeat the incident's fields on every
vertex, and the at-least-once sink may have written rows twice, so measures are
always taken once per observation. Observation rows are built with a grouped
aggregate (partial aggregation runs before the shuffle, so an observation's
vertices collapse map-side), never with a window over a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast.functions.incident_json import SCALAR_NAMES

OBS_KEY = ["zone", "polled_at", "item_pos"]


def observations(points: DataFrame, columns=SCALAR_NAMES) -> DataFrame:
    """One row per observation with the requested incident columns.

    Where an observation's rows disagree (two polls landed under one key), the
    values of one whole row are taken, chosen deterministically.
    """
    columns = [c for c in columns if c not in OBS_KEY]
    if not columns:
        return points.select(*OBS_KEY).distinct()
    picked = F.min(F.struct(*columns)).alias("_o")
    return points.groupBy(*OBS_KEY).agg(picked).select(*OBS_KEY, *[F.col("_o." + c).alias(c) for c in columns])


def latest_by(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """Per key, the row with the greatest ``order`` tuple (remaining columns break ties).

    Implemented as ``max(struct(order..., columns...))``: a partial aggregate, so a
    hot key is reduced on every map task before the shuffle.
    """
    rest = [c for c in columns if c not in order and c not in keys]
    best = F.max(F.struct(*order, *rest)).alias("_b")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_b." + c).alias(c) for c in order + rest])


def earliest_by(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """Per key, the row with the least ``order`` tuple (a partial aggregate)."""
    rest = [c for c in columns if c not in order and c not in keys]
    best = F.min(F.struct(*order, *rest)).alias("_b")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_b." + c).alias(c) for c in order + rest])


def top_k(df: DataFrame, keys: list[str], order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their 1-based rank.

    Written as ``row_number() <= k`` so Spark plans a partial ``WindowGroupLimit``
    before the shuffle: every map task keeps only its best ``k`` rows per group,
    and a group holding a large share of all rows reaches the final ranking as
    at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)


def nonnull_sum(c: str) -> Column:
    """Sum of the non-null values, 0 when all are null."""
    return F.coalesce(F.sum(c), F.lit(0.0))
