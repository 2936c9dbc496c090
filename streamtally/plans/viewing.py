"""Reports on viewers, accounts and load, over the topics and stored metrics of a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import audience, capacity, playback, traffic, travel
from streamtally.operators.account_groups import shared_account_groups as _account_groups
from streamtally.operators.codec import decode_enriched
from streamtally.operators.metrics import METRICS, compute_metrics
from streamtally.sources.tables import deal_by_count, read_table, read_topic_table


def _log(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Decoded requests, with their time and position in the topic."""
    log, _ = decode_enriched(read_table(spark, tables_dir, "enriched_messages"), ("ts", *columns), ("topic_partition", "msg_offset"))
    return log


def session_watch_time(spark: SparkSession, tables_dir: str, max_gap="30 seconds") -> DataFrame:
    """Playback sessions per token and title, with their segments and watched seconds."""
    return playback.playback_sessions(_log(spark, tables_dir, "token_md5", "movie_name", "request_class"), max_gap)


def startup_delay_report(spark: SparkSession, tables_dir: str, max_wait="30 seconds") -> DataFrame:
    """Per day and organization: the wait from playlist to first segment, and starts that never got one."""
    return playback.startup_delays(_log(spark, tables_dir, "token_md5", "movie_name", "request_class", "organization"), max_wait)


def movie_retention_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title and minute of film: how many viewers got that far."""
    return playback.retention_curve(_log(spark, tables_dir, "token_md5", "movie_name", "movie_segment"))


def peak_concurrent_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: the most viewers watching in one stored window, and when."""
    return playback.peak_viewers(read_table(spark, tables_dir, "metric_rows"))


def carrier_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes by day, country and organization, with all subtotals."""
    return traffic.carrier_traffic(_log(spark, tables_dir, "country", "organization", "body_bytes_sent"))


def metric_log_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and metric: what the store ``log_metric_rows`` lacks or has too much against the log."""
    log, _ = decode_enriched(deal_by_count(read_table(spark, tables_dir, "enriched_messages")))
    return traffic.reconcile(compute_metrics(log, METRICS), read_table(spark, tables_dir, "log_metric_rows"))


def shared_account_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of accounts linked by shared tokens, directly or through other accounts."""
    return _account_groups(read_table(spark, tables_dir, "metric_rows"))


def account_return_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the accounts first seen on a day, how many are active again on each later day."""
    return audience.return_cohorts(read_table(spark, tables_dir, "metric_rows"))


def movies_watched_together(spark: SparkSession, tables_dir: str, min_common: int = 2) -> DataFrame:
    """For each title the ten others whose viewers overlap most with its own."""
    return audience.watched_together(read_table(spark, tables_dir, "metric_rows"), min_common)


def impossible_travel(spark: SparkSession, tables_dir: str, max_speed: float = 1000) -> DataFrame:
    """Accounts used from two countries in less time than the journey takes."""
    return travel.impossible_travel(
        read_topic_table(spark, tables_dir, "access_messages"), read_table(spark, tables_dir, "country_centroids"), max_speed)


def host_outage_hours(spark: SparkSession, tables_dir: str, min_share: float = 0.5) -> DataFrame:
    """Hours in which a delivery host served less than half of its usual requests."""
    return capacity.host_outage_hours(read_topic_table(spark, tables_dir, "access_messages"), min_share)


def traffic_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected requests per hour of the coming week, with the last week as a backtest."""
    return capacity.traffic_forecast(read_table(spark, tables_dir, "access_messages"))
