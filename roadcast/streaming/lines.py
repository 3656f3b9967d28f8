"""Incident lines kept up to date while their vertices arrive singly and in any order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.operators.observations import OBS_KEY

LINE_FIELDS = ["incident_id", "icon_category", "magnitude_of_delay", "delay_seconds"]


def line_vertices_stream(points: DataFrame) -> DataFrame:
    """The distinct vertices of each observation so far, and the least value of each of its fields.

    The state of an observation is as long as its line, however often its rows arrive.
    """
    return points.groupBy(*OBS_KEY).agg(F.collect_set(F.struct("point_index", "longitude", "latitude")).alias("vertices"),
                                        *[F.min(c).alias(c) for c in LINE_FIELDS])


def incident_lines(collected: DataFrame) -> DataFrame:
    """Lines of collected vertices in the order of ``point_index``; ``n_missing`` is 0 for those without gaps.

    Where rows disagree on a vertex, those with both coordinates go first, then the least longitude, then the least
    latitude, nulls last.
    """

    def ordered(v: Column) -> Column:
        lon, lat = v["longitude"], v["latitude"]
        return F.struct(v["point_index"].alias("point_index"), (lon.isNull() | lat.isNull()).alias("partial"),
                        lon.isNull().alias("no_lon"), lon.alias("longitude"), lat.isNull().alias("no_lat"),
                        lat.alias("latitude"))

    rows = collected.withColumn("v", F.array_sort(F.transform("vertices", ordered)))
    first = F.filter("v", lambda v, k: (k == 0) | (F.get(F.col("v"), k - 1)["point_index"] != v["point_index"]))
    rows = rows.withColumn("line", first)
    missing = F.element_at("line", F.lit(-1))["point_index"] + 1 - F.size("line")
    return rows.select(*OBS_KEY, *LINE_FIELDS, missing.cast("int").alias("n_missing"), F.transform(
        "line", lambda v: F.array(v["longitude"], v["latitude"])).alias("coordinates"))
