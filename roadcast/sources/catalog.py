"""The zone catalog: loading, box validation and routing to topics, tables and checkpoints.

The catalog is configuration: one row per zone, a few hundred rows at most, and it
does not grow with the incident data. Spark sees its size and broadcasts it where it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default checkpoint base folder of the zone table streams.
DEFAULT_CHECKPOINT_BASE = "/tmp/checkpoints_kafka_bigquery"
# Table name suffix of a zone's point table (spelt with one f).
TABLE_SUFFIX = "_trafic_table"

# One box part: a decimal number, optionally surrounded by white space.
_DECIMAL_PART = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def load_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone file shaped ``{zone: {"bbox": ..., "topic": ...}}`` as one row per zone."""
    doc = spark.read.text(path, wholetext=True)
    parsed = doc.select(F.from_json("value", "map<string, struct<bbox: string, topic: string>>").alias("m"))
    return (parsed.select(F.explode("m").alias("zone", "z"))
            .select("zone", F.col("z.bbox").alias("bbox"), F.col("z.topic").alias("topic")))


def parse_bbox(zones: DataFrame) -> DataFrame:
    """Add ``lon_min, lat_min, lon_max, lat_max, is_valid`` parsed from ``bbox``.

    A box is valid with exactly four comma-separated decimal parts (white space
    around parts allowed), longitudes in [-180, 180], latitudes in [-90, 90] and
    each minimum strictly below its maximum. The numbers are null when invalid.
    """
    names = ("lon_min", "lat_min", "lon_max", "lat_max")
    nums = F.transform(F.split(F.col("bbox"), ",", -1),
                       lambda p: F.when(p.rlike(_DECIMAL_PART), p.cast("double")))
    df = zones.withColumn("_n", nums)
    n = F.col("_n")
    limit = F.lit(180.0)
    in_range = F.forall(F.sequence(F.lit(0), F.lit(3)), lambda i: F.get(n, i).isNotNull() & (
        F.abs(F.get(n, i)) <= F.when(i % 2 == 0, limit).otherwise(F.lit(90.0))))
    valid = F.coalesce((F.size(n) == 4) & in_range & (F.get(n, 0) < F.get(n, 2)) & (F.get(n, 1) < F.get(n, 3)),
                       F.lit(False))
    df = df.withColumn("is_valid", valid)
    out = df.select(*zones.columns, "is_valid",
                    *[F.when(F.col("is_valid"), F.get(n, i)).alias(name) for i, name in enumerate(names)])
    return out


def route(zones: DataFrame, checkpoint_base: str = DEFAULT_CHECKPOINT_BASE) -> DataFrame:
    """Add each zone's table name ``{zone}_trafic_table`` and checkpoint ``{base}/{table}``."""
    base = checkpoint_base.rstrip("/")
    table = F.concat(F.col("zone"), F.lit(TABLE_SUFFIX))
    return zones.withColumn("table_name", table).withColumn(
        "checkpoint", F.concat(F.lit(base + "/"), table))


def zone_catalog_load(zones: DataFrame, checkpoint_base: str = DEFAULT_CHECKPOINT_BASE) -> DataFrame:
    """One row per zone with its parsed box, validity, topic, table and checkpoint."""
    out = route(parse_bbox(zones), checkpoint_base)
    return out.select("zone", "topic", "lon_min", "lat_min", "lon_max", "lat_max",
                      "is_valid", "table_name", "checkpoint")


def invalid_zones(zones: DataFrame) -> DataFrame:
    """Zones whose box is invalid, with the box text, for reporting."""
    return parse_bbox(zones).where(~F.col("is_valid")).select("zone", "bbox", "topic")


def valid_boxes(zones: DataFrame) -> DataFrame:
    """Valid zones with their four box numbers (invalid zones are excluded)."""
    return (parse_bbox(zones).where(F.col("is_valid"))
            .select("zone", "lon_min", "lat_min", "lon_max", "lat_max"))


def topic_zones(zones: DataFrame) -> DataFrame:
    """``topic -> zone`` for catalog zones that have a topic."""
    return zones.where(F.col("topic").isNotNull()).select("topic", "zone")
