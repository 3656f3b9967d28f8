"""From landed poll responses to topic messages and typed incidents.

Every function here is a narrow projection over the responses (no shuffle) except
the fetch de-duplication, which hash-partitions on ``fetch_id`` with map-side
partial de-duplication. Items stay inside their response array while a message is
built, so ingest is stateless and one response never becomes one task's group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.functions import incident_json as J
from roadcast.functions.timeutil import epoch_seconds, utc_date, utc_instant
from roadcast.sources.catalog import parse_bbox

OK = "ok"

# Leaf selector sent to the incident service: the item fields the formatter reads.
FIELDS_SELECTOR = ("{incidents{type,geometry{type,coordinates},properties{id,iconCategory,"
                   "magnitudeOfDelay,startTime,endTime,from,to,length,delay,timeValidity}}}")
# Categories and validities the poller requests by default.
DEFAULT_CATEGORIES = (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 14)
DEFAULT_VALIDITIES = ("present", "future")
DEFAULT_LANGUAGE = "fr-FR"
# Host and path of the public incident-details service the poller calls.
DEFAULT_HOST = "api.tomtom.com"
URL_PATH = "/traffic/services/5/incidentDetails"


FETCH_COLUMNS = ["fetch_id", "zone", "polled_at", "status", "body", "error", "landed_at"]


def distinct_fetches(responses: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``fetch_id``; rows landed twice are exact copies.

    Because copies are identical, ``distinct`` over the needed columns is the
    same as keeping one row per fetch id, and it plans a hash aggregate (one
    shuffle, no sort of the response bodies); only the needed columns are read.
    A streaming frame keeps key-based de-duplication, whose state holds keys only.
    """
    cols = columns or [c for c in FETCH_COLUMNS if c in responses.columns]
    if responses.isStreaming:
        return responses.dropDuplicates(["fetch_id"]).select(*cols)
    return responses.select(*cols).distinct()


def with_outcome(responses: DataFrame) -> DataFrame:
    """Parse each body once and add ``outcome`` and ``items`` (null unless ok)."""
    parsed = responses.withColumn("_doc", J.parse_json_text(F.col("body")))
    parsed = parsed.withColumn("outcome", J.fetch_outcome(F.col("status"), F.col("_doc")))
    return parsed.withColumn(
        "items", F.when(F.col("outcome") == OK, J.response_items(F.col("_doc")))).drop("_doc")


def poll_outcomes(responses: DataFrame) -> DataFrame:
    """Distinct fetches with outcome and kept/rejected item counts (no message text)."""
    df = with_outcome(distinct_fetches(responses, ["fetch_id", "zone", "polled_at", "status", "body", "landed_at"]))
    df = df.select("fetch_id", "zone", "polled_at", "landed_at", "outcome", F.size("items").alias("_n"),
                   F.size(F.filter("items", J.item_is_kept)).alias("_k"))
    return df.select(
        "fetch_id", "zone", "polled_at", "landed_at", "outcome",
        F.when(F.col("_n").isNull() | (F.col("_n") < 0), 0).otherwise(F.col("_k")).cast("int").alias("n_formatted"),
        F.when(F.col("_n").isNull() | (F.col("_n") < 0), 0).otherwise(F.col("_n") - F.col("_k")).cast("int")
        .alias("n_rejected"))


def _zone_topics(zones: DataFrame) -> DataFrame:
    return zones.select("zone", "topic")


def _kept_positions() -> Column:
    """Places of the kept items in the response, comma-separated; null when all were kept."""
    places = F.filter(F.transform("items", lambda item, k: F.when(J.item_is_kept(item), k)), lambda k: k.isNotNull())
    return F.when(F.col("_n") > F.size("_kept"), F.array_join(places.cast("array<string>"), ",")).alias("item_positions")


def poll_ingest(responses: DataFrame, zones: DataFrame, positions: bool = False) -> DataFrame:
    """Exactly one message per distinct fetch: outcome, counts and the flat-record JSON array.

    Failed and empty polls give ``[]``. Each zone's rows are independent, so one
    zone's failures never affect another zone's messages. With ``positions``, a
    column ``item_positions`` lists where the kept items stood in the response,
    for messages that leave some out.
    """
    df = with_outcome(distinct_fetches(responses, ["fetch_id", "zone", "polled_at", "status", "body"]))
    df = df.select("fetch_id", "zone", "polled_at", "outcome", F.size("items").alias("_n"),
                   F.filter("items", J.item_is_kept).alias("_kept"), *(["items"] if positions else []))
    value = F.to_json(F.transform("_kept", J.flat_record), {"ignoreNullFields": "false"})
    out = df.select(
        "fetch_id", "zone", "polled_at", "outcome",
        F.when(F.col("_kept").isNull(), 0).otherwise(F.size("_kept")).cast("int").alias("n_formatted"),
        F.when(F.col("_kept").isNull(), 0).otherwise(F.col("_n") - F.size("_kept")).cast("int")
        .alias("n_rejected"),
        F.coalesce(value, F.lit("[]")).alias("value"), *([_kept_positions()] if positions else []))
    out = out.join(_zone_topics(zones), "zone", "left")
    return out.select("fetch_id", "zone", "polled_at", "topic", "outcome",
                      "n_formatted", "n_rejected", "value", *(["item_positions"] if positions else []))


def ingest_chunked(responses: DataFrame, zones: DataFrame, max_items: int = 500, positions: bool = False) -> DataFrame:
    """Poll ingest with each fetch's kept records cut into messages of at most ``max_items``.

    ``first_item`` is the position of the chunk's first record among the kept
    records, so item positions survive the split. A fetch with nothing kept gives
    one empty chunk. With ``positions``, a column ``item_positions`` lists where a
    chunk's items stood in the response, if that left some out.
    """
    if max_items < 1:
        raise ValueError("max_items must be positive")
    df = with_outcome(distinct_fetches(responses, ["fetch_id", "zone", "polled_at", "status", "body"]))
    df = df.select("fetch_id", "zone", "polled_at", "items", F.size("items").alias("_n"),
                   F.transform(F.filter("items", J.item_is_kept), J.flat_record).alias("_kept"))
    df = df.select("fetch_id", "zone", "polled_at", "_kept", *([_kept_positions()] if positions else []))
    n_kept = F.when(F.col("_kept").isNull(), 0).otherwise(F.size("_kept"))
    n_chunks = F.greatest(F.lit(1), F.ceil(n_kept / F.lit(max_items)).cast("int"))
    df = df.withColumn("chunk", F.explode(F.sequence(F.lit(0), n_chunks - 1)))
    part = F.slice("_kept", F.col("chunk") * max_items + 1, F.lit(max_items))
    places = F.array_join(F.slice(F.split("item_positions", ","), F.col("chunk") * max_items + 1, F.lit(max_items)), ",")
    return df.select(
        "fetch_id", F.col("chunk").cast("int").alias("chunk"), "zone", "polled_at",
        (F.col("chunk") * max_items).cast("int").alias("first_item"),
        F.coalesce(F.size(part), F.lit(0)).cast("int").alias("n_items"),
        F.coalesce(F.to_json(part, {"ignoreNullFields": "false"}), F.lit("[]")).alias("value"),
        *([places.alias("item_positions")] if positions else []))


def _ok_items(responses: DataFrame) -> DataFrame:
    fetches = distinct_fetches(responses, ["fetch_id", "zone", "polled_at", "status", "body"])
    df = with_outcome(fetches).where(F.col("outcome") == OK)
    return df.select("fetch_id", "zone", "polled_at",
                     F.posexplode("items").alias("item_pos", "item"))


def item_quarantine(responses: DataFrame) -> DataFrame:
    """Every rejected item of a successful response, with the reason and its JSON text."""
    df = _ok_items(responses).withColumn("reason", J.item_reject_reason(F.col("item")))
    return df.where(F.col("reason").isNotNull()).select(
        "fetch_id", "zone", "polled_at", F.col("item_pos").cast("int").alias("item_pos"),
        "reason", F.to_json(F.col("item")).alias("item_text"))


def response_incidents(responses: DataFrame) -> DataFrame:
    """One typed incident row per kept item of a successful response, geometry kept as a line.

    ``item_pos`` counts every item of the response, rejected ones included.
    """
    df = _ok_items(responses).where(J.item_is_kept(F.col("item")))
    return df.select("fetch_id", "zone", "polled_at", F.col("item_pos").cast("int").alias("item_pos"),
                     *J.typed_from_raw_item(F.col("item")))


def field_select(responses: DataFrame, paths: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Cut each kept item of a successful response down to the given dotted leaf paths.

    The nesting of the paths is kept and the leaves are not converted, which is
    what the service's field selector does. Missing leaves are null. Output: one
    row per kept item with the cut item as JSON text.
    """
    if paths is None:
        paths = [path for _, path, _ in J.INCIDENT_FIELDS]
    tree: dict = {}
    for path in paths:
        node = tree
        parts = path.split(".")
        for part in parts[:-1]:
            node = node.setdefault(part, {})
        node[parts[-1]] = None

    def build(node: dict, prefix: str):
        cols = []
        for key, sub in node.items():
            path = f"{prefix}.{key}" if prefix else key
            if sub is None:
                cols.append(J.member(F.col("item"), path).alias(key))
            else:
                cols.append(F.struct(*build(sub, path)).alias(key))
        return cols

    df = _ok_items(responses).where(J.item_is_kept(F.col("item")))
    return df.select("fetch_id", "zone", "polled_at", F.col("item_pos").cast("int").alias("item_pos"),
                     F.to_json(F.struct(*build(tree, "")), {"ignoreNullFields": "false"}).alias("item_json"))


def request_build(polls: DataFrame, zones: DataFrame, host: str,
                  language: str = DEFAULT_LANGUAGE,
                  categories=DEFAULT_CATEGORIES, validities=DEFAULT_VALIDITIES) -> DataFrame:
    """The request URL of every distinct (zone, polled_at) whose zone has a valid box.

    The API key is not part of the URL; the transport adds it when sending.
    """
    boxes = parse_bbox(zones).where(F.col("is_valid")).select(
        "zone", F.regexp_replace("bbox", r"\s", "").alias("_bbox"))
    p = polls.select("zone", "polled_at").distinct().join(boxes, "zone")
    url = F.concat(
        F.lit(f"https://{host}{URL_PATH}?bbox="), F.col("_bbox"),
        F.lit(f"&fields={FIELDS_SELECTOR}&language={language}&t="),
        epoch_seconds(F.col("polled_at")).cast("string"),
        F.lit("&categoryFilter=" + ",".join(str(c) for c in categories)),
        F.lit("&timeValidityFilter=" + ",".join(validities)))
    return p.select("zone", "polled_at", url.alias("url"))


def zone_health_daily(responses: DataFrame) -> DataFrame:
    """Fetch health per zone and UTC day: polls by outcome, success ratio and item counts."""
    df = poll_outcomes(responses).withColumn("day", utc_date(F.col("polled_at")))

    def n(outcome):
        return F.count(F.when(F.col("outcome") == outcome, 1))

    out = df.groupBy("zone", "day").agg(
        F.count(F.lit(1)).alias("n_polls"), n("ok").alias("n_ok"), n("http_error").alias("n_http_error"),
        n("request_error").alias("n_request_error"), n("other_error").alias("n_other_error"),
        F.sum("n_formatted").cast("bigint").alias("n_items"),
        F.sum("n_rejected").cast("bigint").alias("n_rejected"))
    return out.select("zone", "day", "n_polls", "n_ok", "n_http_error", "n_request_error",
                      "n_other_error", (F.col("n_ok") / F.col("n_polls")).alias("ok_ratio"),
                      "n_items", "n_rejected")


def responses_to_incidents_for_points(responses: DataFrame, zones: DataFrame) -> DataFrame:
    """Typed incidents of ok fetches whose zone has a topic (the ones that reach a zone table)."""
    topics = zones.where(F.col("topic").isNotNull()).select("zone").distinct()
    return response_incidents(responses.join(topics, "zone", "left_semi"))


def due_polls(responses: DataFrame, zones: DataFrame, as_of=None, run_hour: int = 10,
              retry_seconds: int = 300) -> DataFrame:
    """Zones with a valid box that the next daily run has to poll, and why.

    Runs start at ``run_hour`` UTC. A zone not polled since the current run's start is ``scheduled``, once
    however many runs it missed; one whose only poll since then failed gets a ``retry``. ``as_of`` defaults
    to the latest poll. Response bodies are parsed for the current run only.
    """
    now = responses.select(F.max("polled_at")).scalar() if as_of is None else utc_instant(as_of)

    def run_start(at: Column) -> Column:
        offset = F.lit(run_hour * 3600)
        return F.floor((F.unix_seconds(at) - offset) / F.lit(86400)) * F.lit(86400) + offset

    polls = responses.where(F.col("polled_at") <= now)
    last = polls.groupBy("zone").agg(F.max("polled_at").alias("last"))
    recent = with_outcome(polls.where(F.unix_seconds("polled_at") >= run_start(now)))
    recent = recent.groupBy("zone", "polled_at").agg(F.bool_or(F.col("outcome") == OK).alias("ok"))
    recent = recent.groupBy("zone").agg(F.count(F.lit(1)).alias("n"), F.bool_or("ok").alias("ok"))
    due = (parse_bbox(zones).where("is_valid").select("zone").join(last, "zone", "left").join(recent, "zone", "left")
           .where(now.isNotNull() & (F.col("n").isNull() | ((F.col("n") == 1) & ~F.col("ok")))))
    retry = F.col("n").isNotNull()
    missed = F.floor((run_start(now) - run_start(F.col("last"))) / F.lit(86400)) - F.lit(1)
    return due.select(
        "zone", F.when(retry, F.lit("retry")).otherwise(F.lit("scheduled")).alias("reason"),
        F.when(retry, F.timestamp_micros(F.unix_micros("last") + F.lit(retry_seconds * 1_000_000)))
        .otherwise(F.timestamp_seconds(run_start(now))).alias("due_at"),
        F.when(retry, F.lit(0)).otherwise(missed).cast("bigint").alias("n_missed"))
