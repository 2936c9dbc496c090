"""Column expressions shared by batch and streaming code."""

from streamtally.functions.columns import (
    interval_micros, known, floor_time, utc_day, utc_hour, strict_bigint, to_timestamp_utc,
)
from streamtally.functions.classify import REQUEST_CLASSES, SEGMENT_CLASSES, request_class
from streamtally.functions.markers import (
    ENRICHED_MARKERS, with_markers, without_markers,
)

__all__ = [
    "interval_micros", "known", "floor_time", "utc_day", "utc_hour", "strict_bigint",
    "to_timestamp_utc", "REQUEST_CLASSES", "SEGMENT_CLASSES", "request_class",
    "ENRICHED_MARKERS", "with_markers", "without_markers",
]
