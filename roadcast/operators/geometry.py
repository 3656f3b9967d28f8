"""Incident lines: rebuild from points, extents, lengths, vertex checks and box matching.

Per-observation work groups the vertices of one observation (bounded by the
length of one incident line) after a single hash repartition on the observation
key, so the two aggregation steps share one shuffle. Box matching is a range join
written as an equi-join on 1-degree grid cells followed by an exact box test,
never a nested loop over all incidents and all zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.functions.geo import haversine_m, in_box
from roadcast.functions.incident_json import SCALAR_NAMES
from roadcast.operators.observations import OBS_KEY
from roadcast.sources.catalog import valid_boxes

# Cell size, in degrees, of the grid that pre-matches vertices to zone boxes.
MATCH_CELL_DEGREES = 1.0
# Point rows that one task groups by observation, on average.
ROWS_PER_TASK = 250_000


def _by_observation(points: DataFrame) -> DataFrame:
    """Hash-partition point rows by observation so per-vertex and per-line steps share it.

    The steps hold their groups in memory side by side. The number of partitions therefore follows the number of
    rows: point rows compress so well that partitions of a usual size in bytes hold millions of them. The number for
    a small table is left to Spark.
    """
    tasks = points.count() // ROWS_PER_TASK
    return points.repartition(tasks + 1, *OBS_KEY) if tasks else points.repartition(*OBS_KEY)


def geometry_rebuild(points: DataFrame) -> DataFrame:
    """Reassemble each observation's polyline from its point rows, in point_index order."""
    parts = _by_observation(points).groupBy(*OBS_KEY, "point_index").agg(
        F.min(F.struct("longitude", "latitude")).alias("_v"),
        F.min(F.struct(*SCALAR_NAMES)).alias("_s"))
    lines = parts.groupBy(*OBS_KEY).agg(
        F.array_sort(F.collect_list(F.struct("point_index", "_v"))).alias("_pts"),
        F.min("_s").alias("_s"))
    coords = F.transform("_pts", lambda p: F.array(p["_v"]["longitude"], p["_v"]["latitude"]))
    return lines.select(*OBS_KEY, F.size("_pts").cast("int").alias("n_points"), coords.alias("coordinates"),
                        *[F.col("_s." + c).alias(c) for c in SCALAR_NAMES])


def incident_extent(points: DataFrame) -> DataFrame:
    """Bounding box and centre of each observation's complete vertices (nulls when it has none)."""
    complete = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    # where two polls share a key, each of their distinct vertices counts
    v = _by_observation(points).select(
        *OBS_KEY, "point_index", F.when(complete, F.struct("longitude", "latitude")).alias("_v")).distinct()
    return v.groupBy(*OBS_KEY).agg(
        F.countDistinct(F.when(F.col("_v").isNotNull(), F.col("point_index"))).cast("int").alias("n_vertices"),
        F.min("_v.longitude").alias("min_lon"), F.max("_v.longitude").alias("max_lon"),
        F.min("_v.latitude").alias("min_lat"), F.max("_v.latitude").alias("max_lat"),
        F.avg("_v.longitude").alias("centre_lon"), F.avg("_v.latitude").alias("centre_lat"))


def line_length_check(points: DataFrame, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Great-circle length of each complete line against its stated length."""
    parts = _by_observation(points).groupBy(*OBS_KEY, "point_index").agg(
        F.min(F.struct("longitude", "latitude")).alias("_v"), F.min("length_meters").alias("_len"))
    lines = parts.groupBy(*OBS_KEY).agg(
        F.array_sort(F.collect_list(F.struct("point_index", "_v"))).alias("_pts"),
        F.min("_len").alias("stated_m"),
        F.count(F.when(F.col("_v.longitude").isNull() | F.col("_v.latitude").isNull(), 1)).alias("_bad"))
    lines = lines.where((F.size("_pts") >= 2) & (F.col("_bad") == 0))
    n = F.size("_pts")
    legs = F.zip_with(F.slice("_pts", 1, n - 1), F.slice("_pts", 2, n - 1),
                      lambda a, b: haversine_m(a["_v"]["longitude"], a["_v"]["latitude"],
                                               b["_v"]["longitude"], b["_v"]["latitude"]))
    line_m = F.aggregate(legs, F.lit(0.0), lambda acc, x: acc + x)
    out = lines.select(*OBS_KEY, line_m.alias("line_m"), "stated_m")
    ratio = F.when(F.col("stated_m").isNotNull() & (F.col("stated_m") != 0), F.col("line_m") / F.col("stated_m"))
    out = out.withColumn("ratio", ratio)
    return out.withColumn("suspect", F.when(F.col("ratio").isNotNull(),
                                             (F.col("ratio") < low) | (F.col("ratio") > high)))


def vertex_validation(points: DataFrame, zones: DataFrame, margin: float = 0.1) -> DataFrame:
    """Vertices that are missing, impossible, or outside their zone's valid box grown by ``margin``."""
    v = points.select(*OBS_KEY, "point_index", "longitude", "latitude")
    boxes = valid_boxes(zones)
    v = v.join(boxes, "zone", "left")
    lon, lat = F.col("longitude"), F.col("latitude")
    outside = F.col("lon_min").isNotNull() & ~in_box(
        lon, lat, F.col("lon_min") - margin, F.col("lat_min") - margin,
        F.col("lon_max") + margin, F.col("lat_max") + margin)
    reason = (F.when(lon.isNull() | lat.isNull(), F.lit("missing"))
              .when(~lon.between(-180.0, 180.0) | ~lat.between(-90.0, 90.0), F.lit("out_of_range"))
              .when(outside, F.lit("outside_zone")))
    failing = v.withColumn("reason", reason).where(F.col("reason").isNotNull())
    # one failing vertex for each key, also where two polls share it
    return failing.groupBy(*OBS_KEY, "point_index").agg(
        F.min(F.struct("longitude", "latitude", "reason")).alias("_v")).select(*OBS_KEY, "point_index", "_v.*")


def zone_cells(zones: DataFrame, cell: float = MATCH_CELL_DEGREES) -> DataFrame:
    """Each valid box with every grid cell it touches (bounded by the box area)."""
    b = valid_boxes(zones)
    xs = F.sequence(F.floor(F.col("lon_min") / cell), F.floor(F.col("lon_max") / cell))
    ys = F.sequence(F.floor(F.col("lat_min") / cell), F.floor(F.col("lat_max") / cell))
    return (b.withColumn("_cx", F.explode(xs)).withColumn("_cy", F.explode(ys))
            .withColumnRenamed("zone", "matched_zone"))


def bbox_match(points: DataFrame, zones: DataFrame, carry: tuple[str, ...] = (),
               cell: float = MATCH_CELL_DEGREES) -> DataFrame:
    """Each observation with every valid zone box holding at least one of its vertices (edges count)."""
    v = points.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).select(
        *OBS_KEY, *carry, "longitude", "latitude",
        F.floor(F.col("longitude") / cell).alias("_cx"), F.floor(F.col("latitude") / cell).alias("_cy"))
    cells = zone_cells(zones, cell)
    m = v.join(cells, ["_cx", "_cy"]).where(
        in_box(F.col("longitude"), F.col("latitude"), F.col("lon_min"), F.col("lat_min"),
               F.col("lon_max"), F.col("lat_max")))
    if carry:
        return m.groupBy(*OBS_KEY, "matched_zone").agg(*[F.min(c).alias(c) for c in carry])
    return m.select(*OBS_KEY, "matched_zone").distinct()


def cross_zone_incidents(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Observations whose vertices fall in two or more catalog zones."""
    m = bbox_match(points, zones, carry=("incident_id",))
    out = m.groupBy(*OBS_KEY).agg(F.min("incident_id").alias("incident_id"),
                                  F.sort_array(F.collect_list("matched_zone")).alias("matched_zones"))
    out = out.withColumn("n_zones", F.size("matched_zones").cast("int")).where(F.col("n_zones") >= 2)
    return out.select(*OBS_KEY, "incident_id", "n_zones", "matched_zones")


def zone_overlap_pairs(zones: DataFrame, cell: float = MATCH_CELL_DEGREES) -> DataFrame:
    """Pairs of valid zones whose boxes overlap with positive area.

    Candidate pairs come from an equi-join on shared grid cells, then the exact
    intersection is computed, so the catalog is never joined with itself in full.
    """
    c = zone_cells(zones, cell)
    a = c.select(F.col("matched_zone").alias("zone_a"), "_cx", "_cy",
                 *[F.col(x).alias(x + "_a") for x in ("lon_min", "lat_min", "lon_max", "lat_max")])
    b = c.select(F.col("matched_zone").alias("zone_b"), "_cx", "_cy",
                 *[F.col(x).alias(x + "_b") for x in ("lon_min", "lat_min", "lon_max", "lat_max")])
    pairs = a.join(b, ["_cx", "_cy"]).where(F.col("zone_a") < F.col("zone_b")).drop("_cx", "_cy").distinct()
    w = F.least("lon_max_a", "lon_max_b") - F.greatest("lon_min_a", "lon_min_b")
    h = F.least("lat_max_a", "lat_max_b") - F.greatest("lat_min_a", "lat_min_b")
    out = pairs.select("zone_a", "zone_b", w.alias("overlap_lon"), h.alias("overlap_lat"))
    out = out.where((F.col("overlap_lon") > 0) & (F.col("overlap_lat") > 0))
    return out.withColumn("overlap_area", F.col("overlap_lon") * F.col("overlap_lat"))


def category_filter(points: DataFrame, categories=None) -> DataFrame:
    """Point rows whose category is in ``categories`` (default: the categories the poller requests)."""
    from roadcast.operators.ingest import DEFAULT_CATEGORIES
    cats = list(DEFAULT_CATEGORIES if categories is None else categories)
    return points.where(F.col("icon_category").isin(cats))


def validity_filter(points: DataFrame, validities=None) -> DataFrame:
    """Point rows whose time validity equals one of ``validities`` exactly (default present, future)."""
    from roadcast.operators.ingest import DEFAULT_VALIDITIES
    vals = list(DEFAULT_VALIDITIES if validities is None else validities)
    return points.where(F.col("time_validity").isin(vals))


def filtered_points(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Point rows passing the category, validity and own-zone-box filters, whole observations kept.

    Rows are hash-partitioned by observation once; the per-observation box test
    and the semi-join back to the rows reuse that partitioning.
    """
    rows = _by_observation(points)
    boxes = valid_boxes(zones)
    inside = (rows.join(boxes, "zone")
              .where(in_box(F.col("longitude"), F.col("latitude"), F.col("lon_min"), F.col("lat_min"),
                            F.col("lon_max"), F.col("lat_max")))
              .groupBy(*OBS_KEY).agg(F.count(F.lit(1)).alias("_n")).select(*OBS_KEY))
    kept = validity_filter(category_filter(rows))
    return kept.join(inside, OBS_KEY, "left_semi")
