"""Ingest and decode over the real tables, checked against plain-Python versions of the same rules."""

import datetime as dt
import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from roadcast.operators import decode, ingest

FIELDS = [("type", ("type",), "text"), ("incident_id", ("properties", "id"), "text"),
          ("icon_category", ("properties", "iconCategory"), "int"),
          ("magnitude_of_delay", ("properties", "magnitudeOfDelay"), "int"),
          ("start_time", ("properties", "startTime"), "time"), ("end_time", ("properties", "endTime"), "time"),
          ("from_location", ("properties", "from"), "text"), ("to_location", ("properties", "to"), "text"),
          ("length_meters", ("properties", "length"), "double"), ("delay_seconds", ("properties", "delay"), "double"),
          ("time_validity", ("properties", "timeValidity"), "text"), ("geometry_type", ("geometry", "type"), "text"),
          ("coordinates", ("geometry", "coordinates"), "coords")]
MISSING = object()
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})$")


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def parse(text):
    try:
        return json.loads(text, object_pairs_hook=_no_repeats)
    except (ValueError, TypeError):
        return MISSING


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def typed(v, kind):
    if v is MISSING or v is None:
        return None
    if kind == "text":
        return v if isinstance(v, str) else None
    if kind == "int":
        return v if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31 else None
    if kind == "double":
        return float(v) if is_number(v) else None
    if kind == "time":
        if not isinstance(v, str) or not ISO.match(v):
            return None
        t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
        return t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if kind == "coords":
        if not isinstance(v, list):
            return None
        out = []
        for vertex in v:
            if vertex is None:
                out.append(None)
            elif isinstance(vertex, list) and all(x is None or is_number(x) for x in vertex):
                out.append(tuple(None if x is None else float(x) for x in vertex))
            else:
                return None
        return tuple(out)
    raise ValueError(kind)


def get_path(item, path):
    cur = item
    for key in path:
        if not isinstance(cur, dict) or key not in cur:
            return MISSING
        cur = cur[key]
    return cur


def kept(item):
    if not isinstance(item, dict):
        return False
    return all(k not in item or isinstance(item[k], dict) for k in ("properties", "geometry"))


def response_items(status, body):
    if status is None or status >= 400:
        return None
    doc = parse(body) if body is not None else MISSING
    if doc is MISSING:
        return None
    if isinstance(doc, list):
        return doc
    if isinstance(doc, dict) and isinstance(doc.get("incidents"), list):
        return doc["incidents"]
    return []


def _round(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, tuple):
        return tuple(_round(x) for x in v)
    return v


def _spark_rows(df, cols):
    out = []
    for r in df.select(*cols).collect():
        row = []
        for c in cols:
            v = r[c]
            if isinstance(v, list):
                v = tuple(None if x is None else tuple(x) for x in v)
            row.append(_round(v))
        out.append(tuple(row))
    return sorted(out, key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_response_incidents_match_python(spark, folder):
    responses = spark.read.parquet(os.path.join(folder, "responses.parquet"))
    seen, expected = set(), []
    for r in responses.select("fetch_id", "status", "body").collect():
        if r.fetch_id in seen:
            continue
        seen.add(r.fetch_id)
        items = response_items(r.status, r.body)
        for pos, item in enumerate(items or []):
            if kept(item):
                expected.append(tuple([r.fetch_id, pos] + [_round(typed(get_path(item, p), k)) for _, p, k in FIELDS]))
    cols = ["fetch_id", "item_pos"] + [name for name, _, _ in FIELDS]
    got = _spark_rows(ingest.response_incidents(responses), cols)
    assert got == sorted(expected, key=repr)


def test_poll_ingest_matches_python(spark, folder):
    responses = spark.read.parquet(os.path.join(folder, "responses.parquet"))
    zones = spark.read.parquet(os.path.join(folder, "zones.parquet"))
    got = {r.fetch_id: r for r in ingest.poll_ingest(responses, zones).collect()}
    topics = {r.zone: r.topic for r in zones.collect()}
    rows = {r.fetch_id: r for r in responses.collect()}
    assert set(got) == set(rows)
    for fid, r in rows.items():
        g = got[fid]
        if r.status is None:
            outcome = "request_error"
        elif r.status >= 400:
            outcome = "http_error"
        elif r.body is None or parse(r.body) is MISSING:
            outcome = "other_error"
        else:
            outcome = "ok"
        items = response_items(r.status, r.body) if outcome == "ok" else []
        keep = [i for i in items if kept(i)]
        flat = [{name: (None if get_path(i, p) is MISSING else get_path(i, p)) for name, p, _ in FIELDS} for i in keep]
        assert (g.outcome, g.n_formatted, g.n_rejected, g.topic) == (
            outcome, len(keep), len(items) - len(keep), topics.get(r.zone)), fid
        assert json.loads(g.value) == flat, fid


def test_message_incidents_match_python(spark, folder):
    messages = spark.read.parquet(os.path.join(folder, "messages.parquet"))
    zones = spark.read.parquet(os.path.join(folder, "zones.parquet"))
    topic_zone = {}
    for z in zones.collect():
        if z.topic is not None:
            topic_zone.setdefault(z.topic, []).append(z.zone)
    seen, expected = set(), []
    for r in messages.collect():
        key = (r.topic, r.partition, r.offset)
        if key in seen or r.topic not in topic_zone:
            continue
        seen.add(key)
        polled = None
        for h in r.headers or []:
            if h.key == "polled_at":
                text = bytes(h.value).decode("utf-8", "replace") if h.value is not None else None
                polled = typed(text, "time")
                break
        if polled is None:
            ts = r.timestamp
            polled = ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts
        if r.value is None:
            continue
        try:
            text = bytes(r.value).decode("utf-8")
        except UnicodeDecodeError:
            continue
        doc = parse(text)
        elements = [doc] if isinstance(doc, dict) else doc if isinstance(doc, list) else []
        for zone in topic_zone[r.topic]:
            for pos, el in enumerate(elements):
                if isinstance(el, dict):
                    expected.append(tuple([r.topic, r.offset, zone, polled, pos]
                                          + [_round(typed(el.get(name, MISSING), k)) for name, _, k in FIELDS]))
    cols = ["topic", "offset", "zone", "polled_at", "item_pos"] + [name for name, _, _ in FIELDS]
    got = _spark_rows(decode.message_incidents(messages, zones), cols)
    assert got == sorted(expected, key=repr)


def test_zone_health_daily_matches_outcomes(spark, folder):
    responses = spark.read.parquet(os.path.join(folder, "responses.parquet"))
    health = ingest.zone_health_daily(responses)
    totals = health.agg(F.sum("n_polls"), F.sum("n_ok"), F.sum("n_http_error"), F.sum("n_request_error"),
                        F.sum("n_other_error"), F.sum("n_items"), F.sum("n_rejected")).first()
    outcomes = ingest.poll_ingest(responses, spark.read.parquet(os.path.join(folder, "zones.parquet")))
    per = {r.outcome: r["count"] for r in outcomes.groupBy("outcome").count().collect()}
    sums = outcomes.agg(F.sum("n_formatted"), F.sum("n_rejected")).first()
    assert list(totals) == [outcomes.count(), per.get("ok", 0), per.get("http_error", 0),
                            per.get("request_error", 0), per.get("other_error", 0), sums[0], sums[1]]
