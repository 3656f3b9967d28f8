"""From topic records to typed incidents and per-vertex point rows.

The same column expressions serve batch frames and streaming frames: records are
matched to their zone through the catalog topic (a checked broadcast join), each
value is parsed once, and elements and vertices are exploded in place. Only the
record de-duplication shuffles, on (topic, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.functions import incident_json as J
from roadcast.functions.timeutil import iso_instant
from roadcast.sources.catalog import topic_zones

RECORD_KEY = ["topic", "partition", "offset"]
# Schema of a zone table row.
POINT_SCHEMA = ("zone string, polled_at timestamp, item_pos int, type string, incident_id string, "
                "icon_category int, magnitude_of_delay int, start_time timestamp, end_time timestamp, "
                "from_location string, to_location string, length_meters double, delay_seconds double, "
                "time_validity string, geometry_type string, point_index int, longitude double, latitude double")
POINT_COLUMNS = ["zone", "polled_at", "item_pos", *J.SCALAR_NAMES, "point_index", "longitude", "latitude"]
# Broker limit on one message, in bytes.
DEFAULT_MESSAGE_LIMIT = 1_000_000


RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp", "headers"]


def distinct_records(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record position; repeated deliveries of a record are exact copies.

    In batch, ``distinct`` over the record columns keeps one copy with a hash
    aggregate (no sort of the values); a stream keeps key-based de-duplication,
    whose state holds record keys only.
    """
    cols = columns or [c for c in RECORD_COLUMNS if c in messages.columns]
    if messages.isStreaming:
        return messages.dropDuplicates(RECORD_KEY).select(*cols)
    return messages.select(*cols).distinct()


def header_polled_at(headers: Column) -> Column:
    """The ``polled_at`` header read as an ISO-8601 instant, or null."""
    return iso_instant(J.header_text(headers, "polled_at"))


def record_polled_at() -> Column:
    """Poll instant of a record: its ``polled_at`` header, else the record timestamp."""
    return F.coalesce(header_polled_at(F.col("headers")), F.col("timestamp"))


def catalog_records(messages: DataFrame, zones: DataFrame, dedupe: bool = True) -> DataFrame:
    """Records on catalog topics with their zone and poll instant."""
    if dedupe:
        messages = distinct_records(messages)
    recs = messages.join(topic_zones(zones), "topic")
    return recs.withColumn("polled_at", record_polled_at())


class RecordDecoder:
    """The decode expressions, built once and reusable across many plans (one per zone stream).

    Fields are first pulled out of each element as variants (one ``variant_get``
    per field), then typed from those columns, which keeps the expression trees
    small and evaluates each path once.
    """

    def __init__(self) -> None:
        self.polled_at = record_polled_at().alias("polled_at")
        self.elements = F.posexplode(J.message_elements(F.col("value"))).alias("item_pos", "_el")
        self.keep_object = J.is_object(F.col("_el"))
        self.members = [J.member(F.col("_el"), name).alias(f"_f_{name}") for name in J.FLAT_NAMES]
        self.typed = [J.typed_value(F.col(f"_f_{name}"), kind).alias(name) for name, _, kind in J.INCIDENT_FIELDS]
        # the items of a message may be those from ``first_item`` on; where others were left out before or among them,
        # the header ``item_positions`` lists the places of all that are there
        self.first = F.coalesce(J.header_text(F.col("headers"), "first_item").cast("int"), F.lit(0)).alias("_first")
        self.positions = F.split(J.header_text(F.col("headers"), "item_positions"), ",").alias("_positions")
        self.item_pos = F.coalesce(F.get("_positions", F.col("item_pos")).cast("int"), F.col("_first") + F.col("item_pos")).alias("item_pos")

    def decode(self, records: DataFrame, keep: tuple[str, ...]) -> DataFrame:
        df = records.select(*keep, "zone", "polled_at", self.positions, self.first, self.elements).where(self.keep_object)
        df = df.select(*keep, "zone", "polled_at", self.item_pos, *self.members)
        return df.select(*keep, "zone", "polled_at", "item_pos", *self.typed)


def decode_records(records: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset"),
                   decoder: RecordDecoder | None = None) -> DataFrame:
    """Typed incidents of records that already carry ``zone`` and ``polled_at``.

    Arrays give their elements by position (non-object elements keep their
    position and are skipped); a lone object is position 0.
    """
    return (decoder or RecordDecoder()).decode(records, keep)


def message_incidents(messages: DataFrame, zones: DataFrame) -> DataFrame:
    """One typed incident per object element of each distinct record on a catalog topic."""
    return decode_records(catalog_records(messages, zones))


def explode_points(incidents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per coordinates element: ``point_index`` from 0, longitude first.

    Null or empty coordinates give no row; a short or null vertex gives nulls.
    """
    df = incidents.select("*", F.posexplode("coordinates").alias("point_index", "_v"))
    return df.select(
        *keep, "zone", "polled_at", "item_pos", *J.SCALAR_NAMES,
        F.col("point_index").cast("int").alias("point_index"),
        F.get(F.col("_v"), 0).alias("longitude"), F.get(F.col("_v"), 1).alias("latitude"))


def topic_points(messages: DataFrame, zones: DataFrame) -> DataFrame:
    """Point rows of all catalog topics: the content the zone tables receive."""
    return explode_points(message_incidents(messages, zones))


def message_quarantine(messages: DataFrame, zones: DataFrame) -> DataFrame:
    """Distinct records that yield no incident, with the first reason that applies."""
    topics = zones.where(F.col("topic").isNotNull()).select("topic").distinct().withColumn("_known", F.lit(True))
    recs = distinct_records(messages, [*RECORD_KEY, "value"]).join(topics, "topic", "left")
    text = F.col("value").cast("string")
    utf8 = F.is_valid_utf8(text)
    doc = J.parse_json_text(F.when(utf8, text))
    recs = recs.withColumn("_utf8", utf8).withColumn("_doc", doc)
    elements = F.when(J.is_object(F.col("_doc")), F.array(F.col("_doc"))).otherwise(J.as_array(F.col("_doc")))
    n_objects = F.size(F.filter(elements, J.is_object))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_topic"))
              .when(F.col("value").isNull(), F.lit("null_value"))
              .when(~F.col("_utf8"), F.lit("invalid_utf8"))
              .when(F.col("_doc").isNull(), F.lit("invalid_json"))
              .when(elements.isNull(), F.lit("not_array"))
              .when(n_objects == 0, F.lit("empty")))
    out = recs.select(*RECORD_KEY, reason.alias("reason"),
                      F.coalesce(F.octet_length("value"), F.lit(0)).cast("int").alias("n_bytes"))
    return out.where(F.col("reason").isNotNull())


def message_size_report(messages: DataFrame, limit_bytes: int = DEFAULT_MESSAGE_LIMIT) -> DataFrame:
    """Bytes and element count of every distinct record, flagging records over the broker limit."""
    recs = distinct_records(messages, [*RECORD_KEY, "value"])
    n_bytes = F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint")
    elements = J.message_elements(F.col("value"))
    return recs.select(*RECORD_KEY, n_bytes.alias("n_bytes"),
                       F.size(elements).cast("int").alias("n_elements"),
                       (n_bytes > F.lit(limit_bytes)).alias("over_limit")).select(
        *RECORD_KEY, "n_bytes",
        F.when(F.col("n_elements") >= 0, F.col("n_elements")).alias("n_elements"), "over_limit")
