"""Reports over the stored metrics of a folder of tables (its ``metric_rows`` table).

Dashboards take the reporting period ``start <= window_start < end``; by default it is
the two weeks from 2026-03-02 to 2026-03-16 UTC that the log covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally import schemas as S
from streamtally.operators import dashboards as D
from streamtally.operators import profiles as P
from streamtally.operators import sketches as K
from streamtally.operators.metrics import consolidate
from streamtally.operators.points import to_points
from streamtally.operators.rollups import filter_tags, resample
from streamtally.functions.classify import PLAYBACK_CLASSES
from streamtally.sources.metric_store import read_metric_store, replace_days, scan_metric_range
from streamtally.sources.tables import read_table
from streamtally.sources.workspace import new_run_dir

# Default reporting period of the dashboards (UTC).
PERIOD_START = "2026-03-02T00:00:00"
PERIOD_END = "2026-03-16T00:00:00"


def metric_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored metric rows of a folder of tables."""
    return read_table(spark, tables_dir, "metric_rows")


def active_viewers(spark, tables_dir, start=PERIOD_START, end=PERIOD_END):
    """Distinct known tokens with a playlist or media segment request in the period."""
    return D.active_viewers(metric_rows(spark, tables_dir), start, end)


def active_viewers_keep_missing(spark, tables_dir, start=PERIOD_START, end=PERIOD_END):
    """Audience counting a missing token as one more viewer; only the text ``null`` is dropped."""
    return D.active_viewers(metric_rows(spark, tables_dir), start, end, keep_missing=True)


def active_movies(spark, tables_dir, start=PERIOD_START, end=PERIOD_END):
    """Distinct titles with a playlist or media segment request in the period."""
    return D.active_movies(metric_rows(spark, tables_dir), start, end)


def total_plays(spark, tables_dir, start=PERIOD_START, end=PERIOD_END):
    """Playlist fetches in the period."""
    return D.total_plays(metric_rows(spark, tables_dir), start, end)


def watch_seconds_series(spark, tables_dir, start=PERIOD_START, end=PERIOD_END, interval="1 hour",
                         segment_seconds=6):
    """Seconds watched per hour of the period, empty hours as null."""
    return D.watch_seconds_series(metric_rows(spark, tables_dir), start, end, interval, segment_seconds)


def route_viewing_hours(spark, tables_dir, start=PERIOD_START, end=PERIOD_END, route="ovod"):
    """Viewer-hours on one delivery route."""
    return D.route_viewing_hours(metric_rows(spark, tables_dir), start, end, route)


def top_viewers_by_plays(spark, tables_dir, start=PERIOD_START, end=PERIOD_END, k=10):
    """The ten (day, token) pairs with most playlist fetches over the period."""
    return D.top_viewers_by_plays(metric_rows(spark, tables_dir), start, end, k)


def top_viewers_by_watch_time(spark, tables_dir, start=PERIOD_START, end=PERIOD_END, k=10):
    """The ten (day, token, class) groups with most watch seconds, first segments and other requests ranked per class."""
    return D.top_viewers_by_watch_time(metric_rows(spark, tables_dir), start, end, k)


def top_viewers_by_segment_watch_time(spark, tables_dir, start=PERIOD_START, end=PERIOD_END, k=10):
    """The ten (day, token) pairs with most watch seconds from first and later segments together."""
    return D.top_viewers_by_watch_time(metric_rows(spark, tables_dir), start, end, k, segments_only=True)


def top_movies_by_plays(spark, tables_dir, start=PERIOD_START, end=PERIOD_END, k=10):
    """The ten (day, title) pairs with most playlist fetches over the period."""
    return D.top_movies_by_plays(metric_rows(spark, tables_dir), start, end, k)


def top_movies_by_watch_time(spark, tables_dir, start=PERIOD_START, end=PERIOD_END, k=10):
    """The ten (day, title, class) groups with most watch seconds, first segments and other requests ranked per class."""
    return D.top_movies_by_watch_time(metric_rows(spark, tables_dir), start, end, k)


def top_movies_by_segment_watch_time(spark, tables_dir, start=PERIOD_START, end=PERIOD_END, k=10):
    """The ten (day, title) pairs with most watch seconds from first and later segments together."""
    return D.top_movies_by_watch_time(metric_rows(spark, tables_dir), start, end, k, segments_only=True)


def top_ips_by_requests(spark, tables_dir, start=PERIOD_START, end=PERIOD_END, k=10):
    """The ten (day, client IP) pairs with most requests over the period."""
    return D.top_ips_by_requests(metric_rows(spark, tables_dir), start, end, k)


def top_ips_by_bytes(spark, tables_dir, start=PERIOD_START, end=PERIOD_END, k=10):
    """The ten (day, client IP) pairs with most bytes sent over the period."""
    return D.top_ips_by_bytes(metric_rows(spark, tables_dir), start, end, k)


def top_tokens_by_ips(spark, tables_dir, start=PERIOD_START, end=PERIOD_END, interval="1 hour", k=10):
    """Token sharing: the ten tokens seen with most (hour, client IP) pairs."""
    return D.top_tokens_by_ips(metric_rows(spark, tables_dir), start, end, interval, k)


def top_tokens_by_distinct_ips(spark, tables_dir, start=PERIOD_START, end=PERIOD_END, k=10):
    """Token sharing: the ten tokens used from most distinct client IPs."""
    return D.top_tokens_by_ips(metric_rows(spark, tables_dir), start, end, None, k)


def requests_by_country(spark, tables_dir, start=PERIOD_START, end=PERIOD_END):
    """Map layer: located requests per country centroid over the period."""
    return D.requests_by_country(metric_rows(spark, tables_dir), start, end)


def top_organizations(spark, tables_dir, start=PERIOD_START, end=PERIOD_END, k=10):
    """The ten (day, organization) pairs with most requests over the period."""
    return D.top_organizations(metric_rows(spark, tables_dir), start, end, k)


def requests_by_status(spark, tables_dir, start=PERIOD_START, end=PERIOD_END):
    """Requests per status label over the period, a missing status included."""
    return D.requests_by_status(metric_rows(spark, tables_dir), start, end)


def top_accounts_by_tokens(spark, tables_dir, start=PERIOD_START, end=PERIOD_END, interval="1 hour", k=10):
    """Account sharing: the ten accounts seen with most (hour, token) pairs."""
    return D.top_accounts_by_tokens(metric_rows(spark, tables_dir), start, end, interval, k)


def top_accounts_by_ips(spark, tables_dir, start=PERIOD_START, end=PERIOD_END, interval="1 hour", k=10):
    """Account sharing: the ten accounts seen with most (hour, client IP) pairs."""
    return D.top_accounts_by_ips(metric_rows(spark, tables_dir), start, end, interval, k)


def top_accounts_by_distinct_tokens(spark, tables_dir, start=PERIOD_START, end=PERIOD_END, k=10):
    """Account sharing: the ten accounts that used most distinct tokens."""
    return D.top_accounts_by_tokens(metric_rows(spark, tables_dir), start, end, None, k)


def top_accounts_by_distinct_ips(spark, tables_dir, start=PERIOD_START, end=PERIOD_END, k=10):
    """Account sharing: the ten accounts that used most distinct client IPs."""
    return D.top_accounts_by_ips(metric_rows(spark, tables_dir), start, end, None, k)


def approx_active_viewers(spark, tables_dir, start=PERIOD_START, end=PERIOD_END):
    """Estimated audience (HyperLogLog, well within 5%) over the period."""
    return K.approx_active_viewers(metric_rows(spark, tables_dir), start, end)


def approx_daily_viewers_per_movie(spark, tables_dir):
    """Estimated distinct viewers per day and title, from the title-route-token metric."""
    return K.approx_daily_viewers_per_movie(metric_rows(spark, tables_dir))


def approx_distinct_ips_per_token(spark, tables_dir):
    """Estimated distinct client IPs per known token."""
    return K.approx_distinct_ips_per_token(metric_rows(spark, tables_dir))


def rolling_audience(spark, tables_dir, folder: str | None = None):
    """Daily, weekly and monthly audience for every day, from sketches stored by day."""
    folder = folder or new_run_dir(spark, "rolling_audience")
    K.store_daily_audience(metric_rows(spark, tables_dir), folder)
    return K.rolling_audience(K.read_daily_audience(spark, folder))


def approx_heavy_hitter_ips(spark, tables_dir, share=0.01):
    """Client IPs carrying at least ``share`` of all requests, with their exact count."""
    return K.approx_heavy_hitter_ips(metric_rows(spark, tables_dir), share=share)


def hourly_class_series(spark, tables_dir):
    """Requests per UTC hour and request class: the traffic mix."""
    return P.hourly_class_series(metric_rows(spark, tables_dir))


def status_hourly_series(spark, tables_dir):
    """Requests per UTC hour and status label, to watch denial and expiry rates."""
    return P.status_hourly_series(metric_rows(spark, tables_dir))


def organization_daily_traffic(spark, tables_dir):
    """Requests per UTC day and organization, every organization value included."""
    return P.organization_daily_traffic(metric_rows(spark, tables_dir))


def route_daily_viewing_hours(spark, tables_dir):
    """Viewer-hours per UTC day and known delivery route."""
    return P.route_daily_viewing_hours(metric_rows(spark, tables_dir))


def metric_daily_totals(spark, tables_dir):
    """Stored rows, summed measures and distinct windows per UTC day and metric, to reconcile metrics."""
    return P.metric_daily_totals(metric_rows(spark, tables_dir))


def ip_daily_traffic(spark, tables_dir):
    """Requests and bytes per UTC day and client IP, the table behind both IP rankings."""
    return P.ip_daily_traffic(metric_rows(spark, tables_dir))


def country_daily_map(spark, tables_dir):
    """Located requests and distinct known tokens per UTC day and country centroid."""
    return P.country_daily_map(metric_rows(spark, tables_dir))


def daily_movie_report(spark, tables_dir):
    """Plays, segment watch seconds and distinct viewers per UTC day and known title."""
    return P.daily_movie_report(metric_rows(spark, tables_dir))


def account_sharing_profile(spark, tables_dir):
    """Per known account: requests, distinct tokens, distinct client IPs and active days."""
    return P.account_sharing_profile(metric_rows(spark, tables_dir))


def token_sharing_profile(spark, tables_dir):
    """Per known token: requests, distinct client IPs and distinct accounts."""
    return P.token_sharing_profile(metric_rows(spark, tables_dir))


def top_metric_rows(spark, tables_dir, metric="user_ip", k=10):
    """The ten largest per-window request sums of the client-IP metric, with key and window."""
    return P.top_metric_rows(metric_rows(spark, tables_dir), metric, "user_ip", k)


def scan_metric_range_report(spark, tables_dir, metric="movie", start=PERIOD_START, end=PERIOD_END):
    """All stored rows of one metric in the period, columns unchanged."""
    return scan_metric_range(metric_rows(spark, tables_dir), metric, start, end).select(*S.METRIC_COLUMNS)


def filter_metric_tags(spark, tables_dir):
    """Rows of the token-and-class metric for playback classes and known tokens."""
    rows = filter_tags(metric_rows(spark, tables_dir).where(F.col("metric") == "user"),
                       {"request_class": PLAYBACK_CLASSES}, ["token_md5"])
    return rows.select("metric", "window_start", "window_end", "token_md5", "request_class", "requests")


def resample_metric(spark, tables_dir, metric="user_ip", interval="1 hour"):
    """Requests per epoch-aligned bucket and client IP."""
    rows = metric_rows(spark, tables_dir).where(F.col("metric") == F.lit(metric))
    return resample(rows, interval, ["user_ip"])


def metric_points_export(spark, tables_dir):
    """Stored rows as time-series points (measurement, time, tags, fields, line protocol)."""
    return to_points(metric_rows(spark, tables_dir))


def compact_metric_store(spark, tables_dir, out: str | None = None):
    """Merge stored rows to one per metric, window and key, written as a new partitioned store."""
    out = out or new_run_dir(spark, "compact_metric_store")
    replace_days(consolidate(metric_rows(spark, tables_dir)), out)
    return read_metric_store(spark, out).select(*S.METRIC_COLUMNS)
