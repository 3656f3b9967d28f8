"""Topic records that no catalog zone's topic holds, and the zones that their incidents lie in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.functions.geo import in_box
from roadcast.operators.decode import RECORD_KEY, decode_records, distinct_records, record_polled_at
from roadcast.operators.geometry import MATCH_CELL_DEGREES, zone_cells
from roadcast.sources.catalog import topic_zones


def stray_records(messages: DataFrame, zones: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The distinct records on topics that the catalog doesn't have, with all columns or those given."""
    return distinct_records(messages.join(topic_zones(zones), "topic", "left_anti"), columns)


def stray_incidents(strays: DataFrame) -> DataFrame:
    """Typed incidents of stray records, with their record's position and without a zone."""
    records = strays.select("*", F.lit(None).cast("string").alias("zone"), record_polled_at().alias("polled_at"))
    return decode_records(records).drop("zone")


def record_zones(incidents: DataFrame, zones: DataFrame, cell: float = MATCH_CELL_DEGREES) -> DataFrame:
    """The zone of each record: the one whose valid box holds a vertex of most of its incidents.

    Ties go to the smallest zone name; records without a vertex in any box give no row. Zones without a topic count
    too, since their records are always stray.
    """
    vertices = (incidents.select(*RECORD_KEY, "item_pos", F.explode("coordinates").alias("v"))
                .select(*RECORD_KEY, "item_pos", F.get("v", F.lit(0)).alias("lon"), F.get("v", F.lit(1)).alias("lat"))
                .where("lon is not null and lat is not null")
                .withColumns({"_cx": F.floor(F.col("lon") / cell), "_cy": F.floor(F.col("lat") / cell)}))
    inside = vertices.join(zone_cells(zones, cell), ["_cx", "_cy"]).where(
        in_box(F.col("lon"), F.col("lat"), F.col("lon_min"), F.col("lat_min"), F.col("lon_max"), F.col("lat_max")))
    votes = (inside.select(*RECORD_KEY, "item_pos", "matched_zone").distinct()
             .groupBy(*RECORD_KEY, "matched_zone").agg(F.count(F.lit(1)).alias("n")))
    best = F.min(F.struct((-F.col("n")).alias("order"), F.col("matched_zone").alias("zone")))
    return votes.groupBy(*RECORD_KEY).agg(best["zone"].alias("zone"))
