"""What viewers come back for: return of accounts by first day, and titles with a common audience."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.columns import named, utc_day

# Titles in one piece of a viewing history; two pieces are paired in one row.
PIECE = 256


def return_cohorts(store: DataFrame) -> DataFrame:
    """Of the accounts first seen on a day, how many are active on each later day.

    Columns: first_day, days_since, accounts, share (of all accounts with that first day).  Days
    without an active account have no row.  Accounts that are null, empty or the text ``null``
    are left out.  Each account is reduced to its set of active days before it moves.
    """
    active = (store.where(F.col("metric") == "user_guid").where(named("user_guid"))
              .groupBy("user_guid").agg(F.collect_set(utc_day("window_start")).alias("days")))
    cohorts = (active.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
               .groupBy("first_day", F.date_diff("day", "first_day").alias("days_since")).agg(F.count("*").alias("accounts")))
    everyone = F.max("accounts").over(Window.partitionBy("first_day"))  # all are active on their first day
    return cohorts.withColumn("share", F.col("accounts") / everyone)


def watched_together(store: DataFrame, min_common: int = 2, k: int = 10) -> DataFrame:
    """For each title the ``k`` others whose viewers overlap most with its own.

    Columns: movie_name, position, related_movie, common_viewers, similarity (common viewers
    divided by the viewers of either title).  Viewers are tokens of the ``ovod`` metric; tokens and
    titles that are null, empty or the text ``null`` are left out.  Titles are related by at least
    ``min_common`` viewers; ties go to more common viewers, then to the smaller title.

    Tokens with equal histories are paired once, with their number.  A long history is cut into
    pieces that are dealt over the tasks, so a shared token that has seen everything is no hot spot.
    """
    views = (store.where(F.col("metric") == "ovod").where(named("movie_name") & named("token_md5"))
             .select("movie_name", "token_md5").distinct())
    histories = (views.groupBy("token_md5").agg(F.sort_array(F.collect_list("movie_name")).alias("titles"))
                 .where(F.size("titles") > 1).groupBy("titles").agg(F.count("*").alias("tokens")))
    pieces = F.transform(F.sequence(F.lit(0), F.expr(f"(size(titles) - 1) div {PIECE}").cast("int")),
                         lambda i: F.slice("titles", i * PIECE + 1, PIECE))
    dealt = (histories.select("tokens", pieces.alias("pieces")).select("tokens", "pieces", F.posexplode("pieces").alias("at", "left"))
             .select("tokens", "left", F.explode(F.slice("pieces", F.col("at") + 1, F.size("pieces"))).alias("right")).repartition("left", "right"))
    pairs = (dealt.select("tokens", "right", F.explode("left").alias("a")).select("tokens", "a", F.explode("right").alias("b"))
             .where("a < b").groupBy("a", "b").agg(F.sum("tokens").alias("common_viewers"))
             .where(F.col("common_viewers") >= min_common))

    viewers = views.groupBy("movie_name").agg(F.count("*").alias("n"))
    of = lambda title: viewers.select(F.col("movie_name").alias(title), F.col("n").alias(f"viewers_{title}"))
    either = F.col("viewers_a") + F.col("viewers_b") - F.col("common_viewers")
    pairs = pairs.join(of("a"), "a").join(of("b"), "b").withColumn("similarity", F.col("common_viewers") / either)
    both_ways = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("movie_name"), F.col("b").alias("related_movie")),
                                               F.struct(F.col("b").alias("movie_name"), F.col("a").alias("related_movie")))).alias("pair"),
                             "common_viewers", "similarity").select("pair.*", "common_viewers", "similarity")
    best = Window.partitionBy("movie_name").orderBy(F.desc("similarity"), F.desc("common_viewers"), "related_movie")
    return (both_ways.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select("movie_name", "position", "related_movie", "common_viewers", "similarity"))
