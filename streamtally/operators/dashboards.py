"""Dashboard reports over the metric store.

Each report takes the store rows (any DataFrame with the store's columns), a time
range ``start <= window_start < end`` (either bound may be ``None``) and its own
arguments, and returns a small batch DataFrame.  A key is *known* when it is not null
and not exactly the text ``null``; see :func:`streamtally.functions.known`.  Reports
that rank known keys take ``keep_missing=True`` to count a null key as a value of its
own (only the text ``null`` is then dropped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.classify import PLAYBACK_CLASSES, SEGMENT_CLASSES
from streamtally.functions.columns import epoch_micros, floor_time, interval_micros, utc_day, utc_hour
from streamtally.operators.rollups import checked_interval, count_distinct_values, filter_tags, resample, top_k
from streamtally.sources.metric_store import scan_metric_range

SEGMENT_SECONDS = 6


def _total(df: DataFrame, column: str, alias: str) -> DataFrame:
    return df.agg(F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(alias))


def active_viewers(store: DataFrame, start=None, end=None, keep_missing: bool = False) -> DataFrame:
    """Distinct tokens with a playlist or segment request: ``viewers``.

    With ``keep_missing`` a missing token counts as one more viewer.
    """
    rows = filter_tags(scan_metric_range(store, "user", start, end),
                       {"request_class": PLAYBACK_CLASSES}, ["token_md5"], keep_missing)
    return count_distinct_values(rows, [], "token_md5", "viewers")


def active_movies(store: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct titles with a playlist or segment request: ``movies`` (a missing title counts once)."""
    rows = filter_tags(scan_metric_range(store, "movie", start, end), {"request_class": PLAYBACK_CLASSES})
    return count_distinct_values(rows, [], "movie_name", "movies")


def total_plays(store: DataFrame, start=None, end=None) -> DataFrame:
    """Playlist fetches in the range: ``plays``."""
    rows = filter_tags(scan_metric_range(store, "index", start, end), {"request_class": "INDEX"})
    return _total(rows, "requests", "plays")


def watch_seconds_series(store: DataFrame, start, end, interval="1 hour",
                         segment_seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Seconds watched per bucket, ``segment_seconds`` per media segment request.

    Every bucket of the range appears whole, also one that runs past ``end``; a bucket
    without segment requests holds null.
    """
    width = interval_micros(interval)
    last = F.timestamp_micros(F.lit(-(-epoch_micros(end) // width) * width))
    first = F.timestamp_micros(F.lit(epoch_micros(start)))
    stored = store.where((F.col("window_start") >= first) & (F.col("window_start") < last))
    if "day" in store.columns:
        stored = stored.where(F.col("day").between(utc_day(first), utc_day(last)))
    rows = filter_tags(scan_metric_range(stored, "index"), {"request_class": SEGMENT_CLASSES})
    series = resample(rows, interval, (), ("requests",), bucket_col="bucket", fill="null", start=start, end=end)
    return series.select("bucket", (F.col("requests") * F.lit(segment_seconds)).cast("bigint").alias("watch_seconds"))


def route_viewing_hours(store: DataFrame, start=None, end=None, route: str = "ovod") -> DataFrame:
    """Distinct (hour, title, token) combinations on one route: ``viewing_hours``."""
    rows = filter_tags(scan_metric_range(store, "ovod", start, end), {"up_route": route})
    return count_distinct_values(rows, [], [utc_hour("window_start").alias("hour"), "movie_name", "token_md5"],
                                 "viewing_hours")


def _daily_sums(rows: DataFrame, key: str, measure: str, scale: int = 1, extra=()):
    """Per (day, key, extra...) sums of ``measure`` times ``scale``, and the tie-break columns."""
    value = F.sum(measure) if measure == "requests" else F.coalesce(F.sum(measure), F.lit(0))
    sums = (rows.groupBy(utc_day("window_start").alias("day"), key, *extra)
            .agg((value * F.lit(scale)).cast("bigint").alias("_v")))
    return sums, ["day", key, *extra]


def top_viewers_by_plays(store: DataFrame, start=None, end=None, k: int = 10, keep_missing: bool = False) -> DataFrame:
    """The ``k`` (day, token) pairs with most playlist fetches over the whole range."""
    rows = filter_tags(scan_metric_range(store, "user", start, end), {"request_class": "INDEX"}, ["token_md5"],
                       keep_missing)
    sums, keys = _daily_sums(rows, "token_md5", "requests")
    return top_k(sums.withColumnRenamed("_v", "plays"), "plays", k, keys)


def top_viewers_by_watch_time(store: DataFrame, start=None, end=None, k: int = 10,
                              segment_seconds: int = SEGMENT_SECONDS, segments_only: bool = False,
                              keep_missing: bool = False) -> DataFrame:
    """Watch-time ranking of tokens per day.

    As the dashboard is written, first segments and ``FALSE`` requests are ranked per
    class.  ``segments_only`` sums first and later segments together per (day, token).
    """
    if segments_only:
        classes, extra = SEGMENT_CLASSES, ()
    else:
        classes, extra = ("FIRST_SEG", "FALSE"), ("request_class",)
    rows = filter_tags(scan_metric_range(store, "user", start, end), {"request_class": classes}, ["token_md5"],
                       keep_missing)
    sums, keys = _daily_sums(rows, "token_md5", "requests", segment_seconds, extra)
    return top_k(sums.withColumnRenamed("_v", "watch_seconds"), "watch_seconds", k, keys)


def top_movies_by_plays(store: DataFrame, start=None, end=None, k: int = 10, keep_missing: bool = False) -> DataFrame:
    """The ``k`` (day, title) pairs with most playlist fetches over the whole range."""
    rows = filter_tags(scan_metric_range(store, "movie", start, end), {"request_class": "INDEX"}, ["movie_name"],
                       keep_missing)
    sums, keys = _daily_sums(rows, "movie_name", "requests")
    return top_k(sums.withColumnRenamed("_v", "plays"), "plays", k, keys)


def top_movies_by_watch_time(store: DataFrame, start=None, end=None, k: int = 10,
                             segment_seconds: int = SEGMENT_SECONDS, segments_only: bool = False,
                             keep_missing: bool = False) -> DataFrame:
    """Watch-time ranking of titles per day; see :func:`top_viewers_by_watch_time`."""
    if segments_only:
        classes, extra = SEGMENT_CLASSES, ()
    else:
        classes, extra = ("FIRST_SEG", "FALSE"), ("request_class",)
    rows = filter_tags(scan_metric_range(store, "movie", start, end), {"request_class": classes}, ["movie_name"],
                       keep_missing)
    sums, keys = _daily_sums(rows, "movie_name", "requests", segment_seconds, extra)
    return top_k(sums.withColumnRenamed("_v", "watch_seconds"), "watch_seconds", k, keys)


def top_ips_by_requests(store: DataFrame, start=None, end=None, k: int = 10, keep_missing: bool = False) -> DataFrame:
    """The ``k`` (day, client IP) pairs with most requests over the whole range."""
    rows = filter_tags(scan_metric_range(store, "user_ip", start, end), known_keys=["user_ip"],
                       keep_missing=keep_missing)
    sums, keys = _daily_sums(rows, "user_ip", "requests")
    return top_k(sums.withColumnRenamed("_v", "requests"), "requests", k, keys)


def top_ips_by_bytes(store: DataFrame, start=None, end=None, k: int = 10, keep_missing: bool = False) -> DataFrame:
    """The ``k`` (day, client IP) pairs with most bytes sent over the whole range."""
    rows = filter_tags(scan_metric_range(store, "ip_byte", start, end), known_keys=["user_ip"],
                       keep_missing=keep_missing)
    sums, keys = _daily_sums(rows, "user_ip", "bytes_sent")
    return top_k(sums.withColumnRenamed("_v", "bytes_sent"), "bytes_sent", k, keys)


def top_organizations(store: DataFrame, start=None, end=None, k: int = 10, keep_missing: bool = False) -> DataFrame:
    """The ``k`` (day, organization) pairs with most requests over the whole range."""
    rows = filter_tags(scan_metric_range(store, "organization", start, end), known_keys=["organization"],
                       keep_missing=keep_missing)
    sums, keys = _daily_sums(rows, "organization", "requests")
    return top_k(sums.withColumnRenamed("_v", "requests"), "requests", k, keys)


def _sharing(store: DataFrame, metric: str, key: str, value: str, start, end, interval, k: int,
             keep_missing: bool = False) -> DataFrame:
    """Top ``k`` keys by the number of distinct values, or (bucket, value) pairs with ``interval``."""
    rows = filter_tags(scan_metric_range(store, metric, start, end), known_keys=[key], keep_missing=keep_missing)
    values = [value]
    if interval is not None:
        values = [floor_time("window_start", checked_interval(interval) / 1_000_000).alias("_bucket"), value]
    spread = count_distinct_values(rows, key, values, "spread")
    return top_k(spread, "spread", k, [key])


def top_tokens_by_ips(store: DataFrame, start=None, end=None, interval="1 hour", k: int = 10,
                      keep_missing: bool = False) -> DataFrame:
    """Token sharing: tokens by distinct (bucket, IP) pairs; ``interval=None`` counts distinct IPs."""
    return _sharing(store, "token", "token_md5", "user_ip", start, end, interval, k, keep_missing)


def top_accounts_by_tokens(store: DataFrame, start=None, end=None, interval="1 hour", k: int = 10,
                           keep_missing: bool = False) -> DataFrame:
    """Account sharing: accounts by distinct (bucket, token) pairs; ``interval=None`` counts tokens."""
    return _sharing(store, "user_guid", "user_guid", "token_md5", start, end, interval, k, keep_missing)


def top_accounts_by_ips(store: DataFrame, start=None, end=None, interval="1 hour", k: int = 10,
                        keep_missing: bool = False) -> DataFrame:
    """Account sharing: accounts by distinct (bucket, IP) pairs; ``interval=None`` counts IPs."""
    return _sharing(store, "user_guid", "user_guid", "user_ip", start, end, interval, k, keep_missing)


def requests_by_country(store: DataFrame, start=None, end=None) -> DataFrame:
    """Map layer: located requests per country and centroid, all tokens summed."""
    rows = scan_metric_range(store, "country", start, end)
    return rows.groupBy("country", "latitude", "longitude").agg(F.sum("requests").alias("requests"))


def requests_by_status(store: DataFrame, start=None, end=None) -> DataFrame:
    """Requests per status label; a missing status is its own row."""
    rows = scan_metric_range(store, "status", start, end)
    return rows.groupBy("status").agg(F.sum("requests").alias("requests"))
