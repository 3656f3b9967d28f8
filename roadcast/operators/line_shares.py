"""Incident lines cut at zone boxes: how much of a line, and of its delay, lies in each zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.functions.geo import haversine_m
from roadcast.operators.geometry import MATCH_CELL_DEGREES, zone_cells
from roadcast.operators.observations import OBS_KEY

# Shorter parts of a line, in metres, only touch a box.
LEAST_METRES = 0.001


def _clip(start: Column, end: Column, low: Column, high: Column) -> tuple[Column, Column]:
    """Where a segment enters and leaves a range of one coordinate, as fractions of its way; never where it stays out."""
    way = end - start
    flat = way == 0
    first, last = (low - start) / F.nullif(way, F.lit(0.0)), (high - start) / F.nullif(way, F.lit(0.0))
    inside = start.between(low, high)
    enter = F.when(flat, F.when(inside, 0.0).otherwise(2.0)).otherwise(F.least(first, last))
    leave = F.when(flat, F.when(inside, 1.0).otherwise(-1.0)).otherwise(F.greatest(first, last))
    return enter, leave


def _cells(segment: Column, cell: float) -> Column:
    """The grid cells that a segment passes: for each column of cells, those between its ends there.

    Only cells within the range of longitudes and latitudes count, so that wild coordinates give few of them.
    """
    x1, y1, x2, y2 = (segment[name] for name in ("x1", "y1", "x2", "y2"))
    west, east = F.greatest(F.least(x1, x2), F.lit(-180.0)), F.least(F.greatest(x1, x2), F.lit(180.0))

    def height(x: Column) -> Column:
        return F.when(x1 == x2, y1).otherwise(y1 + (y2 - y1) * (x - x1) / F.nullif(x2 - x1, F.lit(0.0)))

    def column(cx: Column) -> Column:
        left, right = F.greatest(cx * cell, west), F.least((cx + 1) * cell, east)
        a, b = height(left), F.when(x1 == x2, y2).otherwise(height(right))
        south, north = F.greatest(F.least(a, b), F.lit(-90.0)), F.least(F.greatest(a, b), F.lit(90.0))
        cys = F.when(south <= north, F.sequence(F.floor(south / cell), F.floor(north / cell)))
        return F.transform(F.coalesce(cys, F.array().cast("array<bigint>")),
                           lambda cy: F.struct(cx.alias("_cx"), cy.alias("_cy")))

    cxs = F.when(west <= east, F.sequence(F.floor(west / cell), F.floor(east / cell)))
    return F.flatten(F.transform(cxs, column))


def line_segments(points: DataFrame) -> DataFrame:
    """One row per observation with a line: its delay, its length ``line_m`` and its ``segments``.

    A line joins the vertices that have both coordinates, in the order of ``point_index``. Where rows disagree on a
    vertex, the least longitude counts, then the least latitude.
    """
    located = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    vertices = points.repartition(*OBS_KEY).groupBy(*OBS_KEY, "point_index").agg(
        F.min(F.when(located, F.struct("longitude", "latitude"))).alias("v"), F.min("delay_seconds").alias("delay"))
    lines = vertices.groupBy(*OBS_KEY).agg(F.min("delay").alias("delay_seconds"), F.array_sort(F.collect_list(
        F.when(F.col("v").isNotNull(), F.struct("point_index", "v")))).alias("line"))
    n = F.size("line")

    def segment(a: Column, b: Column) -> Column:
        x1, y1, x2, y2 = a["v"]["longitude"], a["v"]["latitude"], b["v"]["longitude"], b["v"]["latitude"]
        return F.struct(x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"),
                        haversine_m(x1, y1, x2, y2).alias("metres"))

    lines = lines.where(n > 1).select(*OBS_KEY, "delay_seconds", F.zip_with(
        F.slice("line", F.lit(1), n - 1), F.slice("line", F.lit(2), n - 1), segment).alias("segments"))
    return lines.withColumn("line_m", F.aggregate("segments", F.lit(0.0), lambda total, s: total + s["metres"]))


def zone_line_shares(points: DataFrame, zones: DataFrame, cell: float = MATCH_CELL_DEGREES) -> DataFrame:
    """The part of each observed line inside each valid zone box, and the same share of its delay.

    Segments are straight in longitude and latitude. They meet the boxes through the grid cells that both pass, and
    are cut to box and cell at once: the parts in all cells add up to the part in the box, so no pair needs to be
    told apart from its repetition in another cell.
    """
    segments = line_segments(points).select(*OBS_KEY, "delay_seconds", "line_m", F.explode("segments").alias("s"))
    passed = segments.select(*OBS_KEY, "delay_seconds", "line_m", "s", F.inline(_cells(F.col("s"), cell)))
    met = passed.join(zone_cells(zones, cell), ["_cx", "_cy"])

    def within(low: str, high: str, index: str) -> tuple[Column, Column]:
        return F.greatest(F.col(low), F.col(index) * cell), F.least(F.col(high), (F.col(index) + 1) * cell)

    enter_x, leave_x = _clip(F.col("s.x1"), F.col("s.x2"), *within("lon_min", "lon_max", "_cx"))
    enter_y, leave_y = _clip(F.col("s.y1"), F.col("s.y2"), *within("lat_min", "lat_max", "_cy"))
    part = F.least(F.lit(1.0), leave_x, leave_y) - F.greatest(F.lit(0.0), enter_x, enter_y)
    inside = met.where(part > 0).groupBy(*OBS_KEY, "matched_zone").agg(
        F.sum(part * F.col("s.metres")).alias("inside_m"), F.first("line_m").alias("line_m"),
        F.first("delay_seconds").alias("delay_seconds"))
    share = F.col("inside_m") / F.col("line_m")
    return inside.where(F.col("inside_m") > LEAST_METRES).select(
        *OBS_KEY, "matched_zone", "inside_m", share.alias("share"), (F.col("delay_seconds") * share).alias("delay_inside"))
