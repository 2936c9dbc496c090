"""Rows a watermarked stream would drop: those arriving after their window closed.

A watermark trails the largest event time seen so far by ``lateness``; a window is
closed once its end is at or before the watermark.  Here the watermark at a message is
taken from the messages before it in the same topic partition (by offset), which does
not depend on how the stream was cut into micro-batches.

The running maximum is computed in two levels so that no task holds a whole topic
partition: offsets are cut into blocks, a small table of block maxima gives the
maximum before each block, and a window inside each block gives the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.columns import floor_time, interval_micros

BLOCK_ROWS = 1 << 16


def rows_behind_watermark(log: DataFrame, lateness="10 minutes", width="10 seconds",
                          block: int = BLOCK_ROWS) -> DataFrame:
    """Rows of ``log`` (with ``topic_partition, msg_offset, ts``) whose window was already closed.

    Adds ``window_end`` and ``watermark`` (the watermark when the row arrived).  Copies
    of a re-read message count once.
    """
    late_us = interval_micros(lateness)
    width_us = interval_micros(width)
    rows = (log.dropDuplicates(["topic_partition", "msg_offset"])
            .withColumn("_block", F.floor(F.col("msg_offset") / F.lit(block))))
    blocks = rows.groupBy("topic_partition", "_block").agg(F.max("ts").alias("_block_max"))
    before = Window.partitionBy("topic_partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("topic_partition", "_block", F.max("_block_max").over(before).alias("_prior"))
    inside = Window.partitionBy("topic_partition", "_block").orderBy("msg_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    seen = rows.withColumn("_inside", F.max("ts").over(inside)).join(blocks, ["topic_partition", "_block"], "left")
    high = F.greatest(F.col("_prior"), F.col("_inside"))
    start = floor_time("ts", width_us / 1_000_000)
    out = (seen.withColumn("watermark", F.timestamp_micros(F.unix_micros(high) - F.lit(late_us)))
           .withColumn("window_end", F.timestamp_micros(F.unix_micros(start) + F.lit(width_us))))
    return (out.where(F.col("watermark").isNotNull() & (F.col("window_end") <= F.col("watermark")))
            .drop("_block", "_inside", "_prior"))
