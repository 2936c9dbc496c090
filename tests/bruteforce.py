"""Plain-Python statements of enrichment and decoding, row by row, to test the Spark code against."""

from __future__ import annotations

import json
import re

_INT = re.compile(r"-?[0-9]+")
BIGINT_MIN, BIGINT_MAX = -(2 ** 63), 2 ** 63 - 1

# Missing-value markers of the enriched topic, per field.
MARKERS = {
    "up_route": "NULL", "movie_id": "NULL", "movie_name": "NULL", "request": "NULL", "movie_segment": "null",
    "user_guid": "null", "user_ip": "NULL", "host": "NULL", "https": "NULL", "status": "NULL",
    "body_bytes_sent": "null", "city": "NULL", "country": "null", "latitude": "EMPTY", "longitude": "EMPTY",
    "organization": "NULL", "token_md5": "NULL",
}
WIRE = ("up_route", "movie_id", "movie_name", "request", "index", "movie_segment", "user_guid", "user_ip", "host",
        "https", "status", "body_bytes_sent", "city", "country", "latitude", "longitude", "organization", "token_md5")


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def as_bigint(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if BIGINT_MIN <= v <= BIGINT_MAX else None
    if isinstance(v, str) and _INT.fullmatch(v):
        x = int(v)
        return x if BIGINT_MIN <= x <= BIGINT_MAX else None
    return None


def request_class(segment):
    if segment is None:
        return "FALSE"
    if "seg-1-v1-a1.ts" in segment:
        return "FIRST_SEG"
    if "v1-a1.ts" in segment:
        return "VIDEO_SEG"
    if "index-v1-a1.m3u8" in segment:
        return "INDEX"
    return "FALSE"


def load_object(value):
    try:
        obj = json.loads(value) if value is not None else None
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def enrich_row(ts, value, centroids):
    """``(record, None)`` for an accepted message or ``(None, reason)``."""
    obj = load_object(value)
    if obj is None or ("user_info" in obj and obj["user_info"] is not None
                       and not isinstance(obj["user_info"], dict)):
        return None, "malformed"
    if obj.get("user_info") is None:
        return None, "missing_user_info"
    if ts is None:
        return None, "missing_time"
    ui = obj["user_info"]
    country = as_text(obj.get("country"))
    lat, lon = centroids.get(country, (None, None))
    segment = as_text(obj.get("movie_segment"))
    return (ts, as_text(obj.get("up_route")), as_text(obj.get("movie_id")), as_text(obj.get("movie_name")),
            as_text(obj.get("request")), request_class(segment), segment, as_text(ui.get("user_guid")),
            as_text(ui.get("user_ip")), as_text(obj.get("host")), as_text(obj.get("https")),
            as_text(ui.get("status")), as_bigint(obj.get("body_bytes_sent")), as_text(obj.get("city")), country,
            lat, lon, as_text(obj.get("organization")), as_text(obj.get("token_md5"))), None


def _number(text):
    if text is None:
        return None
    try:
        return float(text)
    except ValueError:
        return None


def decode_row(ts, value):
    """The typed record of an enriched message, or None when it is not a JSON object."""
    obj = load_object(value)
    if obj is None:
        return None
    out = {}
    for field in WIRE:
        text = as_text(obj.get(field))
        if field == "index":
            out["request_class"] = text
            continue
        if text is not None and text == MARKERS[field]:
            text = None
        if field == "body_bytes_sent":
            text = as_bigint(text)
        elif field in ("latitude", "longitude"):
            text = _number(text)
        out[field] = text
    order = ("up_route", "movie_id", "movie_name", "request", "request_class", "movie_segment", "user_guid",
             "user_ip", "host", "https", "status", "body_bytes_sent", "city", "country", "latitude", "longitude",
             "organization", "token_md5")
    return (ts,) + tuple(out[c] for c in order)
