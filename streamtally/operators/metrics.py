"""The eleven 10-second request metrics.

Each metric is a row of :data:`METRICS`: a measurement name, its key columns, its
measure and whether it only counts located requests.  :func:`compute_metrics` computes
any subset in one pass: every request row is fanned out into one narrow row per
metric (``inline`` of an array of structs, keys in a few generic slots), and a single
``groupBy`` over ``(metric, window_start, slots...)`` sums them.  Spark aggregates partially before the
shuffle, so a hot title, token or address is reduced to one row per task and window
before it moves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally import schemas as S
from streamtally.functions.columns import floor_time, interval_micros


@dataclass(frozen=True)
class Metric:
    """One stored measurement: the keys it groups by and what it sums."""

    name: str
    keys: tuple[str, ...]
    measure: str = "requests"          # "requests" counts rows, "bytes_sent" sums bytes
    located_only: bool = False         # count only requests with coordinates
    description: str = ""


# Measurement names and keys of the metric store.
METRICS: tuple[Metric, ...] = (
    Metric("country", ("country", "token_md5", "latitude", "longitude"), located_only=True,
           description="located requests per country and token, with the centroid"),
    Metric("user", ("token_md5", "request_class"), description="requests per token and class"),
    Metric("status", ("status",), description="requests per account status label"),
    Metric("user_guid", ("user_guid", "token_md5", "user_ip"),
           description="requests per account, token and client IP"),
    Metric("index", ("request_class",), description="requests per request class"),
    Metric("user_ip", ("user_ip",), description="requests per client IP"),
    Metric("ip_byte", ("user_ip",), measure="bytes_sent", description="bytes sent per client IP"),
    Metric("movie", ("movie_name", "request_class"), description="requests per title and class"),
    Metric("ovod", ("movie_name", "up_route", "token_md5"),
           description="requests per title, route and token, every route"),
    Metric("token", ("token_md5", "user_ip"), description="requests per token and client IP"),
    Metric("organization", ("organization",), description="requests per client organization"),
)
METRICS_BY_NAME = {m.name: m for m in METRICS}

WINDOW = "10 seconds"

# Log columns any metric reads; decoding can be limited to these.
METRIC_INPUT_COLUMNS = ("ts", "country", "latitude", "longitude", "token_md5", "request_class",
                        "status", "user_guid", "user_ip", "movie_name", "up_route", "organization",
                        "body_bytes_sent")


def located(log: DataFrame) -> DataFrame:
    """Requests whose country has coordinates, the only ones the world map counts."""
    return log.where(F.col("latitude").isNotNull())


def metric(name: str) -> Metric:
    try:
        return METRICS_BY_NAME[name]
    except KeyError:
        raise ValueError(f"unknown metric {name!r}; known: {sorted(METRICS_BY_NAME)}") from None


def _metric_columns(metrics: tuple[Metric, ...]) -> tuple[str, ...]:
    used = {k for m in metrics for k in m.keys}
    return tuple(c for c in S.METRIC_KEY_COLUMNS if c in used)


_NUMERIC_KEYS = ("latitude", "longitude")


def _slots(m: Metric) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """The metric's text keys and numeric keys, each in metric order."""
    return (tuple(k for k in m.keys if k not in _NUMERIC_KEYS), tuple(k for k in m.keys if k in _NUMERIC_KEYS))


def _slot_columns(chosen: tuple[Metric, ...]) -> list[str]:
    n_text = max(len(_slots(m)[0]) for m in chosen)
    n_num = max(len(_slots(m)[1]) for m in chosen)
    return [f"s{i}" for i in range(n_text)] + [f"d{i}" for i in range(n_num)]


def _fan_out(log: DataFrame, chosen: tuple[Metric, ...], keep=()) -> DataFrame:
    """One narrow row per request and metric: ``metric``, generic key slots, ``n``, ``b``.

    Keys go into a few generic slots (``s0..`` text, ``d0..`` numbers) rather than one
    column per key name, so the grouping hashes a handful of columns instead of eleven
    mostly-null ones.  :func:`_unpack` puts the names back after the aggregation.
    """
    slots = _slot_columns(chosen)
    entries = []
    for m in chosen:
        text, num = _slots(m)
        fields = [F.lit(m.name).alias("metric")]
        for slot in slots:
            pool, kind = (text, "string") if slot[0] == "s" else (num, "double")
            i = int(slot[1:])
            fields.append((F.col(pool[i]) if i < len(pool) else F.lit(None).cast(kind)).alias(slot))
        if m.measure == "bytes_sent":
            fields += [F.lit(None).cast("bigint").alias("n"),
                       F.coalesce(F.col("body_bytes_sent"), F.lit(0)).cast("bigint").alias("b")]
        else:
            fields += [F.lit(1).cast("bigint").alias("n"), F.lit(None).cast("bigint").alias("b")]
        entry = F.struct(*fields)
        if m.located_only:
            entry = F.when(F.col("latitude").isNotNull(), entry)
        entries.append(entry)
    # A null entry becomes a row of nulls; dropping it afterwards keeps the fan-out in generated code.
    rows = log.select(*keep, F.inline(F.array(*entries)))
    return rows.where(F.col("metric").isNotNull()) if any(m.located_only for m in chosen) else rows


def _unpack(sums: DataFrame, chosen: tuple[Metric, ...]) -> DataFrame:
    """Named key columns from the generic slots; null where a key is not the metric's."""
    key_types = {f.name: f.dataType for f in S.METRIC_SCHEMA.fields}
    named = []
    for column in _metric_columns(chosen):
        expr = None
        for m in chosen:
            text, num = _slots(m)
            if column in text:
                slot = f"s{text.index(column)}"
            elif column in num:
                slot = f"d{num.index(column)}"
            else:
                continue
            cond = F.col("metric") == F.lit(m.name)
            expr = F.when(cond, F.col(slot)) if expr is None else expr.when(cond, F.col(slot))
        named.append(expr.cast(key_types[column]).alias(column))
    return sums.select("metric", "window_start", "window_end", *named, "requests", "bytes_sent")


def compute_metrics(log: DataFrame, metrics=None, width=WINDOW, lateness=None) -> DataFrame:
    """Windowed sums of several metrics from one read of ``log``.

    Output columns: ``metric, window_start, window_end``, the key columns used by the
    chosen metrics (null where not a key of the row's metric), ``requests`` (null for
    byte metrics) and ``bytes_sent`` (null for count metrics).  Missing key values form
    their own group; windows without requests give no row.

    With ``lateness`` the log is a stream: a watermark trails the newest request time by
    ``lateness``, each window is emitted once when the watermark passes its end (append
    mode), and rows that arrive behind the watermark are dropped.
    """
    chosen = tuple(metric(m) if isinstance(m, str) else m for m in (metrics or METRICS))
    width_us = interval_micros(width)
    slots = _slot_columns(chosen)
    measures = [F.sum("n").alias("requests"), F.sum("b").alias("bytes_sent")]
    if lateness is not None:
        rows = _fan_out(log.withWatermark("ts", str(lateness)), chosen, keep=("ts",))
        window = F.window("ts", f"{width_us // 1_000_000} seconds").alias("w")
        sums = rows.groupBy(window, "metric", *slots).agg(*measures).select(
            "metric", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            *slots, "requests", "bytes_sent")
        return _unpack(sums, chosen)
    rows = _fan_out(log, chosen, keep=(floor_time("ts", width_us / 1_000_000).alias("window_start"),))
    sums = rows.groupBy("metric", "window_start", *slots).agg(*measures).withColumn(
        "window_end", F.timestamp_micros(F.unix_micros("window_start") + F.lit(width_us)))
    return _unpack(sums, chosen)


def consolidate(metrics_df: DataFrame) -> DataFrame:
    """One row per metric, window and key, summing rows written separately.

    Null equals null in the grouping, and a sum over only nulls stays null.
    """
    measures = [c for c in ("requests", "bytes_sent") if c in metrics_df.columns]
    keys = [c for c in metrics_df.columns if c not in measures and c != "day"]
    return metrics_df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in measures])
