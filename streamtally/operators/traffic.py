"""Traffic by carrier with subtotals, and a metric store compared with its log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally import schemas as S
from streamtally.functions.columns import utc_day


def carrier_traffic(log: DataFrame) -> DataFrame:
    """Requests and bytes for each subset of day, country and organization.

    ``log`` holds decoded requests with their ``topic_partition`` and ``msg_offset``; copies of a
    message count once.  Columns outside a row's subset are null, and ``all_days``,
    ``all_countries`` and ``all_organizations`` tell such a subtotal from a missing value.
    Messages are summed by all three columns first, so the eight subsets are made from few rows.
    """
    keys = ("day", "country", "organization")
    messages = log.select("topic_partition", "msg_offset", utc_day("ts").alias("day"), "country", "organization",
                          F.coalesce("body_bytes_sent", F.lit(0)).alias("bytes")).distinct()
    finest = messages.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    outside = [(F.grouping(k) == 1).alias(a) for k, a in zip(keys, ("all_days", "all_countries", "all_organizations"), strict=True)]
    sums = finest.cube(*keys).agg(*outside, F.sum("n").alias("requests"), F.sum("bytes").alias("bytes_sent"))
    return sums.where("requests > 0").select(*keys, "all_days", "all_countries", "all_organizations", "requests", "bytes_sent")


def reconcile(logged: DataFrame, stored: DataFrame) -> DataFrame:
    """Per UTC day and metric, the amounts of two sets of metric rows and what either lacks.

    ``logged`` is what the store should hold.  Amounts (bytes for ``ip_byte``, else requests) are
    summed per metric, window and key on each side.  ``lost`` adds up what is missing in
    ``stored``, ``surplus`` what it has too much, so lost and doubled writes don't cancel out.
    Both sides meet in one grouping, where null keys are equal; nothing is joined.
    """
    amount = F.coalesce(F.when(F.col("metric") == "ip_byte", F.col("bytes_sent")).otherwise(F.col("requests")), F.lit(0))
    keys = ("metric", "window_start", *S.METRIC_KEY_COLUMNS)
    nothing = F.lit(0).cast("long")
    rows = logged.select(*keys, amount.alias("logged"), nothing.alias("stored")).unionByName(
        stored.select(*keys, nothing.alias("logged"), amount.alias("stored")))
    per_key = rows.groupBy(*keys).agg(F.sum("logged").alias("logged"), F.sum("stored").alias("stored"))
    return per_key.groupBy(utc_day("window_start").alias("day"), "metric").agg(
        F.sum("logged").alias("logged"), F.sum("stored").alias("stored"),
        F.sum(F.greatest(F.col("logged") - F.col("stored"), nothing)).alias("lost"),
        F.sum(F.greatest(F.col("stored") - F.col("logged"), nothing)).alias("surplus"))
