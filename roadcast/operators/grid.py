"""Grid-cell analytics: density, hotspots, congestion clusters and centroid areas.

Cells are ``floor(degrees / cell)`` on both axes. Counting is done with grouped
aggregates (partial aggregation absorbs hot cells); iterative algorithms
(connected components, k-means) run as repeated joins and aggregates whose
intermediate tables are stored in the shared folder, so that no iteration
computes the earlier ones again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.functions.geo import cell_index
from roadcast.functions.timeutil import utc_date
from roadcast.operators.components import connected_components
from roadcast.operators.observations import OBS_KEY, nonnull_sum, top_k
from roadcast.session import stored

DEFAULT_CELL = 0.01
POINT_COLUMNS = ["zone", "polled_at", "item_pos", "type", "incident_id", "icon_category", "magnitude_of_delay",
                 "start_time", "end_time", "from_location", "to_location", "length_meters", "delay_seconds",
                 "time_validity", "geometry_type", "point_index", "longitude", "latitude"]


def _complete(points: DataFrame) -> DataFrame:
    return points.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())


def _with_cell(df: DataFrame, cell: float) -> DataFrame:
    return df.withColumn("cell_x", cell_index(F.col("longitude"), cell)).withColumn(
        "cell_y", cell_index(F.col("latitude"), cell))


def grid_density(points: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """Per occupied cell: distinct point rows, observations and incidents."""
    rows = _with_cell(_complete(points).dropDuplicates(), cell)
    return rows.groupBy("cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.countDistinct(*OBS_KEY).alias("n_observations"),
        F.countDistinct("incident_id").alias("n_incidents"))


def _observation_cells(points: DataFrame, cell: float) -> DataFrame:
    """One row per (observation, touched cell) with the observation's delay."""
    rows = _with_cell(_complete(points), cell)
    return rows.groupBy("zone", "polled_at", "item_pos", "cell_x", "cell_y").agg(
        F.min("delay_seconds").alias("delay_seconds"))


def congestion_hotspots(points: DataFrame, cell_degrees: float = DEFAULT_CELL, k: int = 10) -> DataFrame:
    """Each zone's top ``k`` cells by total delay, each observation counted once per cell."""
    oc = _observation_cells(points, cell_degrees)
    cells = oc.groupBy("zone", "cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("n_observations"), nonnull_sum("delay_seconds").alias("total_delay"))
    ranked = top_k(cells, ["zone"], [F.desc("total_delay"), F.asc("cell_x"), F.asc("cell_y")], k)
    return ranked.select("zone", "cell_x", "cell_y", "n_observations", "total_delay", "rank")


def approx_heavy_cells(points: DataFrame, cell: float = DEFAULT_CELL, phi: float = 0.001) -> DataFrame:
    """Cells holding at least ``phi`` of all distinct complete point rows.

    Counts are exact (a grouped aggregate with map-side combining), which meets
    any error bound; the threshold uses the total as a scalar subquery.
    """
    rows = _with_cell(_complete(points).dropDuplicates(), cell)
    counts = rows.groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("est_points"))
    total = counts.select(F.sum("est_points")).scalar()
    return counts.where(F.col("est_points") >= F.lit(phi) * total)


def incident_clusters(points: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """Connected components of a zone-day's incidents linked by shared grid cells.

    Every incident is linked to the least incident of each cell that its complete vertices occupy that day,
    so a crowded cell adds one link for each incident, not one for each pair.
    """
    group = ["zone", "day"]
    cells = (_with_cell(_complete(points).where(F.col("incident_id").isNotNull()), cell)
             .select("zone", utc_date(F.col("polled_at")).alias("day"), "incident_id", "cell_x", "cell_y")
             .distinct())
    cells = stored(cells, "incident_cells")
    cell_key = [*group, "cell_x", "cell_y"]
    least = cells.groupBy(*cell_key).agg(F.min("incident_id").alias("least_id"))
    links = cells.join(least, cell_key).select(
        F.struct(*group, "incident_id").alias("incident"),
        F.struct(*group, F.col("least_id").alias("incident_id")).alias("least"))
    found = connected_components(links, "incident", "least").select(
        "node.*", F.col("component.incident_id").alias("cluster_id"))
    labels = cells.select(*group, "incident_id").distinct().join(found, [*group, "incident_id"], "left")
    labels = labels.withColumn("cluster_id", F.coalesce("cluster_id", "incident_id"))
    sizes = labels.groupBy(*group, "cluster_id").agg(F.count(F.lit(1)).cast("int").alias("cluster_size"))
    return labels.join(sizes, [*group, "cluster_id"]).select(*group, "incident_id", "cluster_id", "cluster_size")


def line_centres(points: DataFrame) -> DataFrame:
    """Centre (mean complete vertex) and delay of every observation."""
    rows = _complete(points)
    return rows.groupBy(*OBS_KEY).agg(
        F.avg("longitude").alias("x"), F.avg("latitude").alias("y"),
        F.min("delay_seconds").alias("delay_seconds"))


def hotspot_kmeans(points: DataFrame, k: int = 5, tolerance: float = 1e-7) -> DataFrame:
    """Per zone, ``k`` congestion areas found by Lloyd's iterations on observation line centres until they settle.

    Start centroids are the ``k`` centres with the smallest hash of the
    observation key (deterministic). The centres are written once. Each iteration attaches the zone's k
    centroids to every centre as one small array (always a broadcast join, so the centres are never
    shuffled again), picks the nearest in place, and averages per (zone, cluster) with a partial aggregate.
    The centroid table is bounded by zones times k. Output: one row per zone and cluster with its centroid,
    observation count and total delay.
    """
    centres = stored(line_centres(points), "line_centres")
    seeds = top_k(centres, ["zone"], [F.xxhash64(*OBS_KEY).asc(), F.asc("polled_at"), F.asc("item_pos")], k,
                  rank_name="cluster")
    cent = stored(seeds.select("zone", "cluster", F.col("x").alias("cx"), F.col("y").alias("cy")), "centroids", "none")

    def assign(cent_df: DataFrame) -> DataFrame:
        # one row per zone holding its k centroids; bounded by catalog size times k
        arrays = cent_df.groupBy("zone").agg(F.collect_list(F.struct("cluster", "cx", "cy")).alias("_c"))
        with_c = centres.join(F.broadcast(arrays), "zone")
        dist = F.transform("_c", lambda c: F.struct(
            ((F.col("x") - c["cx"]) ** 2 + (F.col("y") - c["cy"]) ** 2).alias("d"), c["cluster"].alias("cluster")))
        return with_c.withColumn("cluster", F.array_min(dist)["cluster"]).drop("_c")

    while True:
        assigned = assign(cent)
        new = assigned.groupBy("zone", "cluster").agg(F.avg("x").alias("nx"), F.avg("y").alias("ny"))
        moved = cent.join(new, ["zone", "cluster"], "left").select(
            "zone", "cluster", F.coalesce("nx", "cx").alias("nx"), F.coalesce("ny", "cy").alias("ny"),
            "cx", "cy")
        moved = stored(moved, "centroids", "none")
        shift = moved.select(F.max(F.greatest(F.abs(F.col("nx") - F.col("cx")),
                                              F.abs(F.col("ny") - F.col("cy"))))).first()[0]
        cent = moved.select("zone", "cluster", F.col("nx").alias("cx"), F.col("ny").alias("cy"))
        if shift is None or shift <= tolerance:
            break
    assigned = assign(cent)
    stats = assigned.groupBy("zone", "cluster").agg(
        F.count(F.lit(1)).alias("n_observations"), nonnull_sum("delay_seconds").alias("total_delay"))
    return cent.join(stats, ["zone", "cluster"], "left").select(
        "zone", F.col("cluster").cast("int").alias("cluster"), F.col("cx").alias("centre_lon"),
        F.col("cy").alias("centre_lat"), F.coalesce("n_observations", F.lit(0)).alias("n_observations"),
        F.coalesce("total_delay", F.lit(0.0)).alias("total_delay"))
