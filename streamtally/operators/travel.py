"""Accounts that are in two countries sooner than anyone could travel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.columns import HOUR_MICROS, interval_micros, named
from streamtally.operators.enrich import checked_dimension, parse_raw

EARTH_RADIUS_KM = 6371


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two structs with ``latitude`` and ``longitude`` in degrees."""
    half = lambda part: F.pow(F.sin(F.radians(b[part] - a[part]) / 2), F.lit(2))
    chord = half("latitude") + F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"])) * half("longitude")
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def impossible_travel(messages: DataFrame, countries: DataFrame, max_speed: float = 1000, block="1 hour") -> DataFrame:
    """Neighbouring requests of an account that are further apart than ``max_speed`` km/h allows.

    Reads accepted raw messages with a located country and an account that is not null, empty or the
    text ``null``; repeated requests change nothing.  An account's requests are ordered by time, then
    country, and each is compared with the one before.  Columns: user_guid, from_ts, from_country,
    to_ts, to_country, distance_km.

    Requests are dealt by account and block of time, so a shared account with much of the traffic
    spreads over the tasks.  Only the first and last request of a block meet those of other blocks.
    """
    parsed = parse_raw(messages)
    fields, width = F.col("_parsed"), interval_micros(block)
    account, country = fields["user_info"]["user_guid"], fields["country"]
    fine = F.col("reason").isNull() & country.isNotNull() & named(account)
    # Grouped before the filter, and by a country that can't be null: a filter on the parsed text would parse it once more.
    seen = (parsed.groupBy(account.alias("user_guid"), F.floor(F.unix_micros("ts") / F.lit(width)).alias("block"), "ts",
                           F.coalesce(country, F.lit("")).alias("country"))
            .agg(F.bool_or(fine).alias("fine")).where("fine"))
    dim, small = checked_dimension(countries)
    located = seen.join(F.broadcast(dim) if small else dim, "country").where("latitude IS NOT NULL AND longitude IS NOT NULL")
    here = F.struct("ts", "country", "latitude", "longitude")
    requests = located.select("user_guid", "block", here.alias("here"))

    far = distance_km(F.col("before"), F.col("here"))
    hours = (F.unix_micros("here.ts") - F.unix_micros("before.ts")) / F.lit(HOUR_MICROS)
    in_block = Window.partitionBy("user_guid", "block").orderBy("here.ts", "here.country")
    edges = (requests.withColumn("before", F.lag("here").over(in_block)).withColumn("last", F.lead("here").over(in_block).isNull())
             .withColumn("edge", F.col("before").isNull() | F.col("last"))
             .withColumn("distance_km", far).where(F.col("edge") | (F.col("distance_km") > max_speed * hours)))
    chained = Window.partitionBy("user_guid", F.when(~F.col("edge"), F.col("block"))).orderBy("here.ts", "here.country")
    pairs = edges.withColumn("before", F.coalesce("before", F.lag("here").over(chained))).withColumn("distance_km", far)
    return pairs.where(F.col("distance_km") > max_speed * hours).select(
        "user_guid", F.col("before.ts").alias("from_ts"), F.col("before.country").alias("from_country"),
        F.col("here.ts").alias("to_ts"), F.col("here.country").alias("to_country"), "distance_km")
