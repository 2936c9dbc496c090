"""Delivery capacity: hours in which a host served too little, and the traffic to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.columns import HOUR_MICROS
from streamtally.operators.enrich import parse_raw
from streamtally.operators.quality import dedupe_messages
from streamtally.sources.workspace import save

HISTORY_DAYS = 28  # days before a week that its forecast is made from


def _hour() -> F.Column:
    """The hour of ``ts``, counted from the epoch."""
    return F.floor(F.unix_micros("ts") / F.lit(HOUR_MICROS)).alias("hour")


def _time(hour: str) -> F.Column:
    return F.timestamp_micros(F.col(hour) * F.lit(HOUR_MICROS)).alias("hour")


def host_outage_hours(messages: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Hours in which a host served less than ``min_share`` of its usual requests, silent hours included.

    Reads accepted raw messages with a host, copies of a message once.  ``usual`` is the median of the
    same hour on the seven days before, where hours without messages count as 0.  Hours up to the
    latest of any host are judged.  Columns: host, hour, requests, usual.

    No table of all hosts and hours is made: an hour can only fall short of days that had messages,
    so each counted hour is handed to the same hour of the seven days after it.
    """
    parsed = parse_raw(messages).select(
        "topic_partition", "msg_offset", _hour(), F.when(F.col("reason").isNull(), F.col("_parsed")["host"]).alias("host"))
    counts = save(dedupe_messages(parsed).where("host IS NOT NULL").groupBy("host", "hour").agg(F.count("*").alias("n")), "host-hours")
    latest = counts.agg(F.max("hour")).first()[0]
    days = (counts.select("host", "n", "hour", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("days"))
            .withColumn("hour", F.col("hour") + 24 * F.col("days")).where(F.col("hour") <= F.lit(latest)))
    earlier = F.sort_array(F.collect_list(F.when(F.col("days") > 0, F.col("n"))), asc=False)
    judged = days.groupBy("host", "hour").agg(
        F.coalesce(F.sum(F.when(F.col("days") == 0, F.col("n"))), F.lit(0)).alias("requests"),
        F.coalesce(F.try_element_at(earlier, F.lit(4)), F.lit(0)).alias("usual"))  # the fourth of seven
    return judged.where(F.col("requests") < min_share * F.col("usual")).select("host", _time("hour"), "requests", "usual")


def traffic_forecast(messages: DataFrame) -> DataFrame:
    """Expected requests for each hour of the coming week, and of the last week as a backtest.

    Copies of a message count once; messages without a time are left out.  Columns: hour, requests
    (null after the last day of the log), forecast.  A forecast is the average of its hour of the day,
    times how busy its weekday is against all days, over up to ``HISTORY_DAYS`` days before its week.
    A weekday not seen before counts as average, and without earlier days the forecast is 0.
    """
    spark = messages.sparkSession
    hours = save(messages.where("ts IS NOT NULL").select("topic_partition", "msg_offset", _hour()).distinct()
                 .groupBy("hour").agg(F.count("*").alias("requests")), "hourly-requests")
    first, last = hours.agg(F.expr("min(hour) div 24"), F.expr("max(hour) div 24")).first()
    if last is None:
        return hours.select(_time("hour"), "requests", F.lit(0.0).alias("forecast"))

    # All that follows is small: one row for each hour of the log at most.
    day, clock, weekday = F.expr("hour div 24"), F.expr("hour % 24").alias("clock"), F.expr("hour div 24 % 7").alias("weekday")
    weeks = F.array(F.lit(last - 6), F.lit(last + 1))
    past = (hours.select("*", day.alias("day"), clock, weekday, F.explode(weeks).alias("week"))
            .where(F.col("day").between(F.col("week") - HISTORY_DAYS, F.col("week") - 1)))
    total = lambda name, *keys: past.groupBy("week", *keys).agg(F.sum("requests").alias(name))
    wanted = (spark.range((last - 6) * 24, (last + 8) * 24).withColumnRenamed("id", "hour")
              .select("hour", day.alias("day"), clock, weekday, F.when(day > last, last + 1).otherwise(last - 6).alias("week"))
              .join(hours, "hour", "left").join(total("all_hours", "clock"), ["week", "clock"], "left")
              .join(total("all_weekdays", "weekday"), ["week", "weekday"], "left").join(total("everything"), "week", "left"))
    begin = F.greatest(F.lit(first), F.col("week") - HISTORY_DAYS)
    days, same_weekdays = F.col("week") - begin, F.floor((F.col("day") - begin) / 7)
    busy = F.when(same_weekdays > 0, F.coalesce("all_weekdays", F.lit(0)) / same_weekdays / (F.col("everything") / days)).otherwise(1.0)
    return wanted.select(
        _time("hour"), F.when(F.col("day") <= last, F.coalesce("requests", F.lit(0))).alias("requests"),
        F.when(F.col("everything") > 0, F.coalesce("all_hours", F.lit(0)) / days * busy).otherwise(0.0).alias("forecast"))
