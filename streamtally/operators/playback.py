"""How viewers watch: playback sessions, startup delay, retention by minute, peak audience.

Sessions and delays need the requests of a viewer and title in time order.  One token can
carry much of the traffic, so requests are dealt by token, title *and* block of time: a hot
token spreads over as many tasks as the log has blocks, and each block is sorted once.
What crosses the edge of a block is settled afterwards, on a few rows for each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.classify import PLAYBACK_CLASSES
from streamtally.functions.columns import interval_micros, utc_day
from streamtally.operators.rollups import filter_tags
from streamtally.sources.metric_store import scan_metric_range

SEGMENT_SECONDS = 6
BLOCK = "1 hour"
_POSITION = ("topic_partition", "msg_offset")
_VIEWING = ("token_md5", "movie_name", "block")


def _block_of(ts: str, width: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width)).cast("long")


def _after(later: Column | str, earlier: Column | str) -> Column:
    """Microseconds from one time to the other."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def playback_sessions(log: DataFrame, max_gap="30 seconds", segment_seconds: int = SEGMENT_SECONDS, block=BLOCK) -> DataFrame:
    """One row per playback session of a token and title.

    ``log`` holds decoded requests with their ``topic_partition`` and ``msg_offset``; copies of a
    message count once.  Only playlist and segment requests with a known token and title are
    read.  In time order a session starts at the first request, at every time with a playlist
    request, and at a request more than ``max_gap`` after the one before; requests of the same
    time share a session.  Columns: token_md5, movie_name, session_start, session_end,
    has_playlist, segments, watch_seconds.
    """
    gap, width = interval_micros(max_gap), interval_micros(block)
    if width < gap:
        raise ValueError(f"a block of {block} is shorter than the gap of {max_gap}")
    requests = filter_tags(log, {"request_class": PLAYBACK_CLASSES}, ["token_md5", "movie_name"])
    requests = (requests.select("token_md5", "movie_name", _block_of("ts", width).alias("block"), "ts", "request_class", *_POSITION)
                .repartition(*_VIEWING).distinct())
    moments = requests.groupBy(*_VIEWING, "ts").agg(
        F.bool_or(F.col("request_class") == "INDEX").alias("has_playlist"),
        F.count_if(F.col("request_class") != "INDEX").alias("segments"))

    # Within a block: part 0 has no start of its own and may continue the block before.
    in_order = Window.partitionBy(*_VIEWING).orderBy("ts")
    starts = F.col("has_playlist") | F.coalesce(_after("ts", F.lag("ts").over(in_order)) > gap, F.lit(False))
    parts = (moments.withColumn("starts", starts.cast("int")).withColumn("part", F.sum("starts").over(in_order))
             .groupBy(*_VIEWING, "part")
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.bool_or("has_playlist").alias("has_playlist"),
                  F.sum("segments").alias("segments"))
             .withColumn("last_part", F.max("part").over(Window.partitionBy(*_VIEWING))))

    # Only the first and last part of a block can belong to a longer session; the others stay in their block.
    edge = (F.col("part") == 0) | (F.col("part") == F.col("last_part"))
    parts = parts.withColumn("chain", F.when(~edge, F.col("block")))
    chained = Window.partitionBy("token_md5", "movie_name", "chain").orderBy("first")
    begins = (F.col("part") > 0) | F.coalesce(_after("first", F.lag("last").over(chained)) > gap, F.lit(True))
    return (parts.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(chained))
            .groupBy("token_md5", "movie_name", "chain", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 F.bool_or("has_playlist").alias("has_playlist"), F.sum("segments").alias("segments"))
            .select("token_md5", "movie_name", "session_start", "session_end", "has_playlist", "segments",
                    (F.col("segments") * segment_seconds).alias("watch_seconds")))


def startup_delays(log: DataFrame, max_wait="30 seconds", block=BLOCK) -> DataFrame:
    """Per UTC day and organization: how long viewers wait from playlist to first segment.

    Every playlist request (copies of a message once) with a known token and title is a start.
    Its answer is the next first-segment request of the same token and title within
    ``max_wait``, found as an as-of join in one sort: read backwards, the last answer seen is the
    nearest later one.  Columns: day, organization, starts, unanswered, median_seconds and
    p95_seconds (the smallest delay that half and 95% of the delays don't exceed).
    """
    wait, width = interval_micros(max_wait), interval_micros(block)
    if width < wait:
        raise ValueError(f"a block of {block} is shorter than the wait of {max_wait}")
    requests = filter_tags(log, {"request_class": ["INDEX", "FIRST_SEG"]}, ["token_md5", "movie_name"])
    is_start, own = F.col("request_class") == "INDEX", _block_of("ts", width)
    # An answer soon after a block begins also serves the starts at the end of the block before.
    early = ~is_start & (F.pmod(F.unix_micros("ts"), F.lit(width)) <= wait)
    requests = (requests.select("token_md5", "movie_name", F.explode(F.when(early, F.array(own, own - 1)).otherwise(F.array(own))).alias("block"),
                                "ts", is_start.alias("is_start"), F.when(is_start, F.col("organization")).alias("organization"), *_POSITION)
                .repartition(*_VIEWING).distinct())
    backwards = Window.partitionBy(*_VIEWING).orderBy(F.desc("ts"), "is_start")  # an answer of the same time counts
    answer = F.last(F.when(~F.col("is_start"), F.col("ts")), ignorenulls=True).over(backwards)
    delay = _after(answer, "ts")
    answered = (requests.withColumn("delay", delay).where("is_start")
                .withColumn("delay", F.when(F.col("delay") <= wait, F.col("delay"))))

    # Equal delays are counted before the percentiles, so a busy organization is a short list.
    group = ("day", "organization")
    counts = answered.groupBy(utc_day("ts").alias("day"), "organization", "delay").agg(F.count("*").alias("n"))
    given = F.when(F.col("delay").isNotNull(), F.col("n")).otherwise(0)
    counts = (counts.withColumn("upto", F.sum(given).over(Window.partitionBy(*group).orderBy("delay")))
              .withColumn("all", F.sum(given).over(Window.partitionBy(*group))))
    reaches = lambda percent: F.min(F.when(100 * F.col("upto") >= percent * F.col("all"), F.col("delay"))) / 1e6
    return counts.groupBy(*group).agg(
        F.sum("n").alias("starts"), F.sum(F.col("n") - given).alias("unanswered"),
        reaches(50).alias("median_seconds"), reaches(95).alias("p95_seconds"))


# A segment's number, one to nine digits and not zero, in names such as seg-12-v1-a1.ts.
_SEGMENT_NUMBER = r"seg-(?=[0-9]{1,9}-)(0*[1-9][0-9]*)-v1-a1\.ts"


def retention_curve(log: DataFrame, segment_seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Per title and minute of film: how many tokens got that far, and their share of all.

    A token has reached every minute up to that of the latest segment it requested.  Minutes
    that nobody requested have no row.  Only the latest minute of each token is kept, not a
    row per token and minute; viewers are then summed up from the end of the film.
    """
    number = F.regexp_extract("movie_segment", _SEGMENT_NUMBER, 1).try_cast("bigint")
    seen = (filter_tags(log, known_keys=["token_md5", "movie_name"]).withColumn("number", number).where("number IS NOT NULL")
            .select("movie_name", "token_md5", F.expr(f"(number - 1) * {int(segment_seconds)} div 60").alias("minute"))
            .withColumn("reached", F.col("minute")))
    # One pass gives the latest minute of each token, and the minutes that were requested.
    both = seen.groupingSets([["movie_name", "token_md5"], ["movie_name", "minute"]], "movie_name", "token_md5", "minute").agg(
        F.max("reached").alias("reached"))
    minutes = both.groupBy("movie_name", F.coalesce("minute", "reached").alias("minute")).agg(
        F.count("token_md5").alias("ends"), F.bool_or(F.col("token_md5").isNull()).alias("requested"))
    from_end = Window.partitionBy("movie_name").orderBy(F.desc("minute"))
    return (minutes.withColumn("viewers", F.sum("ends").over(from_end))
            .withColumn("share", F.col("viewers") / F.sum("ends").over(Window.partitionBy("movie_name")))
            .where("requested").select("movie_name", "minute", "viewers", "share"))


def peak_viewers(store: DataFrame, start=None, end=None) -> DataFrame:
    """Per UTC day the most known tokens with a playback request in one stored window, and when.

    Columns: day, peak_viewers, peak_start (the earliest such window).
    """
    rows = filter_tags(scan_metric_range(store, "user", start, end), {"request_class": PLAYBACK_CLASSES}, ["token_md5"])
    windows = (rows.select("window_start", "token_md5").distinct()
               .groupBy("window_start").agg(F.count("*").alias("viewers")))
    best = F.max(F.struct("viewers", (-F.unix_micros("window_start")).alias("before"))).alias("best")
    return (windows.groupBy(utc_day("window_start").alias("day")).agg(best)
            .select("day", F.col("best.viewers").alias("peak_viewers"),
                    F.timestamp_micros(-F.col("best.before")).alias("peak_start")))
