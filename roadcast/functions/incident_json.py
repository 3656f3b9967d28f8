"""Column expressions for incident JSON: responses, raw items, flat records and typing.

Everything here is a built-in Spark expression on ``VARIANT`` values, so it runs
inside the JVM, works the same in batch and streaming plans, and never needs a
shuffle. JSON text is parsed once per response or record with ``try_parse_json``;
a missing key is SQL NULL while an explicit JSON null is a variant null, which is
what the keep rule for raw items needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadcast.functions.timeutil import iso_instant

# The 13 flat incident fields: flat name, path in a raw response item, value kind.
INCIDENT_FIELDS = (
    ("type", "type", "text"),
    ("incident_id", "properties.id", "text"),
    ("icon_category", "properties.iconCategory", "int"),
    ("magnitude_of_delay", "properties.magnitudeOfDelay", "int"),
    ("start_time", "properties.startTime", "time"),
    ("end_time", "properties.endTime", "time"),
    ("from_location", "properties.from", "text"),
    ("to_location", "properties.to", "text"),
    ("length_meters", "properties.length", "double"),
    ("delay_seconds", "properties.delay", "double"),
    ("time_validity", "properties.timeValidity", "text"),
    ("geometry_type", "geometry.type", "text"),
    ("coordinates", "geometry.coordinates", "coords"),
)

FLAT_NAMES = tuple(name for name, _, _ in INCIDENT_FIELDS)
# The twelve scalar incident columns repeated on every point row.
SCALAR_NAMES = FLAT_NAMES[:-1]

_NUMBER = r"^(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))$"
_COORDS = r"^ARRAY<(VOID|ARRAY<(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)|VOID)>)>$"


def parse_json_text(text: Column) -> Column:
    """Parse JSON text into a variant; invalid JSON (including repeated keys) gives null."""
    return F.try_parse_json(text)


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object (false for SQL NULL)."""
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def member(v: Column, path: str) -> Column:
    """The variant at a dotted path below ``v``; SQL NULL when the key is missing."""
    return F.variant_get(v, "$." + path, "variant")


def as_array(v: Column) -> Column:
    """The elements of a JSON array, or null when ``v`` is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def response_items(doc: Column) -> Column:
    """Items of a parsed response body: a bare array, or the array under ``incidents``."""
    return F.coalesce(as_array(doc), F.try_variant_get(doc, "$.incidents", "array<variant>"))


def fetch_outcome(status: Column, doc: Column) -> Column:
    """Class a landed call as ok, http_error, request_error or other_error."""
    return (F.when(status.isNull(), F.lit("request_error"))
            .when(status >= 400, F.lit("http_error"))
            .when(doc.isNull(), F.lit("other_error"))
            .otherwise(F.lit("ok")))


def _holds_object_or_missing(v: Column) -> Column:
    return v.isNull() | is_object(v)


def item_reject_reason(item: Column) -> Column:
    """Why the formatter rejects a raw item, or null when it is kept.

    Non-objects are rejected; so is an item whose ``properties`` or ``geometry``
    key is present and does not hold an object (an explicit null included).
    """
    return (F.when(~is_object(item), F.lit("not_object"))
            .when(~_holds_object_or_missing(member(item, "properties")), F.lit("bad_properties"))
            .when(~_holds_object_or_missing(member(item, "geometry")), F.lit("bad_geometry")))


def item_is_kept(item: Column) -> Column:
    return item_reject_reason(item).isNull()


def flat_record(item: Column) -> Column:
    """The 13-key flat record of a raw item, values copied untyped (missing keys are null)."""
    return F.struct(*[member(item, path).alias(name) for name, path, _ in INCIDENT_FIELDS])


def typed_value(v: Column, kind: str) -> Column:
    """Type one field value: only values of the right JSON kind survive, others become null."""
    schema = F.schema_of_variant(v)
    if kind == "text":
        return F.when(schema == "STRING", F.variant_get(v, "$", "string"))
    if kind == "int":
        return F.when(schema == "BIGINT", F.try_variant_get(v, "$", "int"))
    if kind == "double":
        return F.when(schema.rlike(_NUMBER), F.try_variant_get(v, "$", "double"))
    if kind == "time":
        return iso_instant(F.when(schema == "STRING", F.variant_get(v, "$", "string")))
    if kind == "coords":
        return F.when(schema.rlike(_COORDS), F.try_variant_get(v, "$", "array<array<double>>"))
    raise ValueError(f"unknown field kind {kind}")


def typed_from_raw_item(item: Column) -> list[Column]:
    """The 13 typed incident columns of a raw response item (nested paths)."""
    return [typed_value(member(item, path), kind).alias(name) for name, path, kind in INCIDENT_FIELDS]


def typed_from_flat_record(record: Column) -> list[Column]:
    """The 13 typed incident columns of a flat record element of a topic message."""
    return [typed_value(member(record, name), kind).alias(name) for name, _, kind in INCIDENT_FIELDS]


def message_elements(value: Column) -> Column:
    """Elements of a message value: valid UTF-8 JSON array, or a lone object as one element."""
    text = F.when(F.is_valid_utf8(value.cast("string")), value.cast("string"))
    doc = parse_json_text(text)
    return F.when(is_object(doc), F.array(doc)).otherwise(as_array(doc))


def header_text(headers: Column, key: str) -> Column:
    """Text of the first message header with the given key, or null."""
    first = F.get(F.filter(headers, lambda h: h["key"] == F.lit(key)), 0)
    return first["value"].cast("string")
