"""Approximate reports for long ranges: distinct counts from mergeable sketches, and heavy-hitter IPs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.classify import PLAYBACK_CLASSES
from streamtally.functions.columns import known, utc_day
from streamtally.operators.rollups import filter_tags
from streamtally.sources.metric_store import scan_metric_range
from streamtally.sources.tables import read_output

# Sketches of 2**14 registers: small groups are counted exactly, large ones with a
# standard deviation of 0.8%.  A sketch grows with its group.
REGISTERS_LOG2 = 14


def sketch(c) -> F.Column:
    """A mergeable summary of the distinct texts in ``c``; null is no value, empty text is one.

    Sketches skip empty text, so each value gets a character in front.
    """
    return F.hll_sketch_agg(F.concat(F.lit("="), c), REGISTERS_LOG2)


def _approx_distinct(c) -> F.Column:
    return F.coalesce(F.hll_sketch_estimate(sketch(c)), F.lit(0)).cast("double")


def approx_active_viewers(store: DataFrame, start=None, end=None) -> DataFrame:
    """Estimated distinct known tokens with a playlist or segment request: ``viewers``."""
    rows = filter_tags(scan_metric_range(store, "user", start, end),
                       {"request_class": PLAYBACK_CLASSES}, ["token_md5"])
    return rows.agg(_approx_distinct(F.col("token_md5")).alias("viewers"))


def approx_daily_viewers_per_movie(store: DataFrame, start=None, end=None) -> DataFrame:
    """Estimated distinct known tokens per UTC day and known title, any route."""
    rows = filter_tags(scan_metric_range(store, "ovod", start, end), known_keys=["movie_name"])
    return rows.groupBy(utc_day("window_start").alias("day"), "movie_name").agg(
        _approx_distinct(F.when(known("token_md5"), F.col("token_md5"))).alias("viewers"))


def approx_distinct_ips_per_token(store: DataFrame, start=None, end=None) -> DataFrame:
    """Estimated distinct known client IPs per known token."""
    rows = filter_tags(scan_metric_range(store, "token", start, end), known_keys=["token_md5"])
    return rows.groupBy("token_md5").agg(
        _approx_distinct(F.when(known("user_ip"), F.col("user_ip"))).alias("ips"))


def approx_heavy_hitter_ips(store: DataFrame, start=None, end=None, share: float = 0.01) -> DataFrame:
    """Known client IPs carrying at least ``share`` of all known-IP requests, with their exact ``requests``.

    Requests are summed per address, partly before the shuffle, and the total is taken
    from these sums.  A store without requests has no heavy address.
    """
    rows = filter_tags(scan_metric_range(store, "user_ip", start, end), known_keys=["user_ip"])
    sums = rows.groupBy("user_ip").agg(F.coalesce(F.sum("requests"), F.lit(0)).alias("requests"))
    total = sums.agg(F.sum("requests")).scalar()
    return (sums.where((F.col("requests") > 0) & (F.col("requests") >= F.lit(share) * total))
            .select("user_ip", F.col("requests").cast("double").alias("requests")))


_DAILY = T.StructType([T.StructField("sketch", T.BinaryType()), T.StructField("day", T.DateType())])


def store_daily_audience(store: DataFrame, folder: str) -> None:
    """Keep one sketch per UTC day of ``store`` in ``folder``: its known tokens with a playback request.

    The days in ``store`` are added or replaced, others stay; pass the rows of one day to update
    that day.  A sketch has some kilobytes, however large the audience.
    """
    rows = filter_tags(store.where(F.col("metric") == "user"), {"request_class": PLAYBACK_CLASSES}, ["token_md5"])
    (rows.groupBy(utc_day("window_start").alias("day")).agg(sketch(F.col("token_md5")).alias("sketch"))
         .coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder))


def read_daily_audience(spark: SparkSession, folder: str) -> DataFrame:
    """The stored days: ``day, sketch``."""
    return read_output(spark, folder, _DAILY).select("day", "sketch")


def audience_between(days: DataFrame, first, last) -> DataFrame:
    """Estimated distinct viewers from day ``first`` to ``last``, both included, from stored days alone: ``viewers``."""
    merged = F.hll_union_agg("sketch")
    return (days.where(F.col("day").between(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date")))
            .agg(F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).cast("double").alias("viewers")))


def rolling_audience(days: DataFrame, lengths=(1, 7, 30)) -> DataFrame:
    """For every stored day the estimated viewers of the ranges of ``lengths`` days that end with it.

    Each sketch is handed to the later days whose ranges hold it; days that are not stored get no
    row.  Columns: day, and viewers_<n>d for each length.
    """
    age = F.explode(F.sequence(F.lit(0), F.lit(max(lengths) - 1)))
    served = days.select("day", "sketch", age.alias("age")).select(F.date_add("day", F.col("age")).alias("day"), "age", "sketch")
    merged = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("sketch")))).cast("double").alias(f"viewers_{n}d")
              for n in lengths]
    return served.join(days.select("day"), "day", "left_semi").groupBy("day").agg(*merged)
