"""Full daily tables and sharing profiles over the metric store.

These are the unranked tables behind the dashboards' top lists, and per-account and
per-token profiles for reviewing credential sharing.  Each is one grouping; distinct
counts use ``count(DISTINCT ...)``, which Spark plans as a pre-aggregation by
(key, value) so that a hot account or token is spread over its values first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.classify import SEGMENT_CLASSES
from streamtally.functions.columns import known, to_timestamp_utc, utc_day, utc_hour
from streamtally.operators.rollups import count_distinct_values, filter_tags, resample, top_k
from streamtally.sources.metric_store import scan_metric_range

SEGMENT_SECONDS = 6


def _of(metric: str) -> F.Column:
    return F.col("metric") == F.lit(metric)


def _known_or_null(c: str) -> F.Column:
    return F.when(known(c), F.col(c))


def hourly_class_series(store: DataFrame, start=None, end=None) -> DataFrame:
    """Requests per UTC hour and request class (the traffic mix)."""
    rows = scan_metric_range(store, "index", start, end)
    return resample(rows, "1 hour", ["request_class"], bucket_col="hour")


def status_hourly_series(store: DataFrame, start=None, end=None) -> DataFrame:
    """Requests per UTC hour and status label."""
    rows = scan_metric_range(store, "status", start, end)
    return resample(rows, "1 hour", ["status"], bucket_col="hour")


def organization_daily_traffic(store: DataFrame, start=None, end=None) -> DataFrame:
    """Requests per UTC day and organization, every organization value included."""
    rows = scan_metric_range(store, "organization", start, end)
    return rows.groupBy(utc_day("window_start").alias("day"), "organization").agg(
        F.sum("requests").alias("requests"))


def route_daily_viewing_hours(store: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct (hour, title, token) combinations per UTC day and known route."""
    rows = filter_tags(scan_metric_range(store, "ovod", start, end), known_keys=["up_route"])
    hours = rows.select("up_route", utc_hour("window_start").alias("hour"), "movie_name", "token_md5")
    per_route = count_distinct_values(hours, ["up_route", "hour"], ["movie_name", "token_md5"], "n")
    return per_route.groupBy(utc_day("hour").alias("day"), "up_route").agg(
        F.sum("n").cast("bigint").alias("viewing_hours"))


def metric_daily_totals(store: DataFrame, start=None, end=None) -> DataFrame:
    """Per UTC day and metric: stored rows, summed measures and distinct windows."""
    rows = store
    if start is not None:
        rows = rows.where(F.col("window_start") >= to_timestamp_utc(start))
    if end is not None:
        rows = rows.where(F.col("window_start") < to_timestamp_utc(end))
    return rows.groupBy(utc_day("window_start").alias("day"), "metric").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.sum("requests").alias("requests"),
        F.sum("bytes_sent").alias("bytes_sent"),
        F.count_distinct("window_start").alias("distinct_windows"),
    )


def ip_daily_traffic(store: DataFrame, start=None, end=None) -> DataFrame:
    """Requests and bytes per UTC day and client IP, from the two IP metrics in one grouping."""
    rows = store.where(F.col("metric").isin("user_ip", "ip_byte"))
    if start is not None or end is not None:
        rows = scan_metric_range(rows.where(_of("user_ip")), "user_ip", start, end).unionByName(
            scan_metric_range(rows.where(_of("ip_byte")), "ip_byte", start, end))
    return rows.groupBy(utc_day("window_start").alias("day"), "user_ip").agg(
        F.coalesce(F.sum(F.when(_of("user_ip"), F.col("requests"))), F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce(F.sum(F.when(_of("ip_byte"), F.col("bytes_sent"))), F.lit(0)).cast("bigint").alias("bytes_sent"),
    )


def country_daily_map(store: DataFrame, start=None, end=None) -> DataFrame:
    """Located requests and distinct known tokens per UTC day and country centroid."""
    rows = scan_metric_range(store, "country", start, end)
    return rows.groupBy(utc_day("window_start").alias("day"), "country", "latitude", "longitude").agg(
        F.sum("requests").alias("requests"),
        F.count_distinct(_known_or_null("token_md5")).alias("viewers"),
    )


def daily_movie_report(store: DataFrame, start=None, end=None,
                       segment_seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Per UTC day and known title: plays, segment watch seconds and distinct viewers.

    Plays and watch time come from the ``movie`` metric, viewers from ``ovod`` (any
    route); both are read in one scan and combined in one grouping.
    """
    rows = store.where(F.col("metric").isin("movie", "ovod") & known("movie_name"))
    if start is not None or end is not None:
        rows = scan_metric_range(rows.where(_of("movie")), "movie", start, end).unionByName(
            scan_metric_range(rows.where(_of("ovod")), "ovod", start, end))
    is_movie = _of("movie")
    return rows.groupBy(utc_day("window_start").alias("day"), "movie_name").agg(
        F.coalesce(F.sum(F.when(is_movie & (F.col("request_class") == "INDEX"), F.col("requests"))),
                   F.lit(0)).cast("bigint").alias("plays"),
        (F.coalesce(F.sum(F.when(is_movie & F.col("request_class").isin(*SEGMENT_CLASSES), F.col("requests"))),
                    F.lit(0)) * F.lit(segment_seconds)).cast("bigint").alias("watch_seconds"),
        F.count_distinct(F.when(_of("ovod") & known("token_md5"), F.col("token_md5"))).alias("viewers"),
    )


def account_sharing_profile(store: DataFrame, start=None, end=None) -> DataFrame:
    """Per known account: requests, distinct known tokens and IPs, and active UTC days."""
    rows = filter_tags(scan_metric_range(store, "user_guid", start, end), known_keys=["user_guid"])
    return rows.groupBy("user_guid").agg(
        F.sum("requests").alias("requests"),
        F.count_distinct(_known_or_null("token_md5")).alias("tokens"),
        F.count_distinct(_known_or_null("user_ip")).alias("ips"),
        F.count_distinct(utc_day("window_start")).alias("active_days"),
    )


def token_sharing_profile(store: DataFrame, start=None, end=None) -> DataFrame:
    """Per known token: requests and distinct known IPs (``token`` metric), distinct known accounts (``user_guid``)."""
    rows = store.where(F.col("metric").isin("token", "user_guid") & known("token_md5"))
    if start is not None or end is not None:
        rows = scan_metric_range(rows.where(_of("token")), "token", start, end).unionByName(
            scan_metric_range(rows.where(_of("user_guid")), "user_guid", start, end))
    is_token = _of("token")
    return rows.groupBy("token_md5").agg(
        F.coalesce(F.sum(F.when(is_token, F.col("requests"))), F.lit(0)).cast("bigint").alias("requests"),
        F.count_distinct(F.when(is_token & known("user_ip"), F.col("user_ip"))).alias("ips"),
        F.count_distinct(F.when(_of("user_guid") & known("user_guid"), F.col("user_guid"))).alias("accounts"),
    )


def top_metric_rows(store: DataFrame, metric: str = "user_ip", key: str = "user_ip", k: int = 10,
                    start=None, end=None) -> DataFrame:
    """The ``k`` largest per-window sums of a metric, with key and window start."""
    rows = scan_metric_range(store, metric, start, end)
    sums = rows.groupBy("window_start", key).agg(F.sum("requests").alias("requests"))
    return top_k(sums, "requests", k, ["window_start", key])
