"""Export of stored metric rows as time-series points for an outside time-series database.

Each point has a measurement (the metric name), a time (the window start), string tags
and typed fields.  Every key is written both as tag ``tag_<name>`` and as field
``<name>``, and the measure as field ``count``, under the point names below.  The
``line`` column renders the point in the line protocol such databases ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.operators.metrics import METRICS

# Point name of each key column, per measurement, in the order the points list them.
POINT_NAMES = {
    "country": {"country": "country", "token_md5": "token_md5", "latitude": "latitude", "longitude": "longitude"},
    "user": {"token_md5": "user", "request_class": "index"},
    "status": {"status": "status"},
    "user_guid": {"user_guid": "user_guid", "token_md5": "token_md5", "user_ip": "user_ip"},
    "index": {"request_class": "index"},
    "user_ip": {"user_ip": "ip"},
    "ip_byte": {"user_ip": "ip"},
    "movie": {"movie_name": "movie", "request_class": "index"},
    "ovod": {"movie_name": "movie", "up_route": "up_route", "token_md5": "token_md5"},
    "token": {"token_md5": "token_md5", "user_ip": "user_ip"},
    "organization": {"organization": "organization"},
}


NUMERIC_FIELDS = ("latitude", "longitude")


def _escape_tag(c: F.Column) -> F.Column:
    """Backslash before the characters a tag key or value cannot hold bare."""
    for ch in ("\\", ",", "=", " "):
        c = F.replace(c, F.lit(ch), F.lit("\\" + ch))
    return F.replace(c, F.lit("\n"), F.lit("\\n"))  # a line break would end the point


def _escape_field(c: F.Column) -> F.Column:
    """A quoted field string with backslashes and quotes escaped."""
    for ch in ("\\", '"'):
        c = F.replace(c, F.lit(ch), F.lit("\\" + ch))
    return F.concat(F.lit('"'), c, F.lit('"'))


def _per_metric(build) -> F.Column:
    """One expression choosing, by the row's metric, the value ``build(metric, names)`` gives."""
    expr = None
    for metric, names in POINT_NAMES.items():
        cond = F.col("metric") == F.lit(metric)
        expr = F.when(cond, build(metric, names)) if expr is None else expr.when(cond, build(metric, names))
    return expr


def _text(column: str) -> F.Column:
    return F.col(column).cast("string")


def _tag_map(metric, names):
    pairs = []
    for column, name in names.items():
        pairs += [F.lit(f"tag_{name}"), _text(column)]
    return F.create_map(*pairs)


def _field_map(metric, names):
    pairs = []
    for column, name in names.items():
        pairs += [F.lit(name), _text(column)]
    return F.create_map(*pairs)


def _tag_text(metric, names):
    """``,tag_<name>=<value>`` for every key present; tags may not be empty."""
    parts = []
    for column, name in names.items():
        value = _text(column)
        parts.append(F.when(value.isNotNull() & (F.length(value) > 0),
                            F.concat(F.lit(f",tag_{_plain(name)}="), _escape_tag(value))).otherwise(F.lit("")))
    return F.concat(*parts)


def _field_text(metric, names):
    """``<name>="<value>",`` for every key present, without quotes for numbers; strings may be empty."""
    parts = []
    for column, name in names.items():
        value = _text(column)
        written = value if column in NUMERIC_FIELDS else _escape_field(value)
        parts.append(F.when(value.isNotNull(), F.concat(F.lit(f"{_plain(name)}="), written, F.lit(",")))
                     .otherwise(F.lit("")))
    return F.concat(*parts)


def _plain(name: str) -> str:
    return name.replace("\\", "\\\\").replace(",", "\\,").replace("=", "\\=").replace(" ", "\\ ")


def to_points(store: DataFrame, metrics=None) -> DataFrame:
    """Points of the chosen metrics (all by default), built in one pass over the store.

    Every expression is built per metric from its fixed key list, so the whole
    projection compiles into generated code.
    """
    names = [m if isinstance(m, str) else m.name for m in (metrics or METRICS)]
    rows = store.where(F.col("metric").isin(names))
    measure = F.when(F.col("metric") == F.lit("ip_byte"), F.col("bytes_sent")).otherwise(F.col("requests"))
    count = F.coalesce(measure, F.lit(0)).cast("bigint")
    tags = F.map_filter(_per_metric(_tag_map), lambda k, v: v.isNotNull() & (F.length(v) > 0))
    fields = F.map_filter(_per_metric(_field_map), lambda k, v: v.isNotNull())
    line = F.concat(_escape_tag(F.col("metric")), _per_metric(_tag_text), F.lit(" "), _per_metric(_field_text),
                    F.lit("count="), count.cast("string"), F.lit("i "),
                    (F.unix_micros("window_start") * F.lit(1000)).cast("string"))
    return rows.select(F.col("metric").alias("measurement"), F.col("window_start").alias("time"),
                       tags.alias("tags"), fields.alias("fields"), count.alias("count"), line.alias("line"))
