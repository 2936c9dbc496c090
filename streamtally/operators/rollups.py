"""Building blocks of the dashboards: tag filters, resampling, distinct counts and top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.columns import epoch_micros, floor_time, interval_micros, known


def filter_tags(df: DataFrame, equals: dict | None = None, known_keys=(), keep_missing: bool = False) -> DataFrame:
    """Select metric rows by tag values and drop rows whose keys are unknown.

    ``equals`` maps a column to one value or a list of values (exact, case-sensitive).
    Each column of ``known_keys`` must be known: not null and not the text ``null``.
    With ``keep_missing`` a null key is kept and only the text ``null`` is dropped,
    so a missing key is counted as a value of its own.
    """
    for column, wanted in (equals or {}).items():
        values = list(wanted) if isinstance(wanted, (list, tuple, set, frozenset)) else [wanted]
        df = df.where(F.col(column).isin(values))
    for column in known_keys:
        if keep_missing:
            df = df.where(~F.col(column).eqNullSafe(F.lit("null")))
        else:
            df = df.where(known(column))
    return df


# Width of the stored metric windows; coarser buckets must be whole multiples of it.
STORED_WIDTH = "10 seconds"


def checked_interval(interval, width=STORED_WIDTH) -> int:
    """``interval`` in microseconds, refused unless it is a whole number of stored windows.

    A bucket that is not a multiple of the window width would split windows between
    buckets, and the stored rows cannot say how.
    """
    micros, base = interval_micros(interval), interval_micros(width)
    if micros % base:
        raise ValueError(f"interval {interval!r} is not a multiple of the {width} metric windows")
    return micros


def resample(df: DataFrame, interval, keys=(), measures=("requests",), time_col: str = "window_start",
             bucket_col: str = "bucket_start", fill: str | None = None, start=None, end=None,
             width=STORED_WIDTH) -> DataFrame:
    """Sum rows into epoch-aligned buckets of ``interval`` per key; empty buckets give no row.

    Exact because ``interval`` must be a multiple of the rows' own ``width``, so
    resampling by an hour and then by a day equals resampling by a day.  With
    ``fill="null"`` (no keys) every bucket of ``[start, end)`` appears, empty ones with
    null measures.
    """
    micros = checked_interval(interval, width)
    bucket = floor_time(time_col, micros / 1_000_000).alias(bucket_col)
    sums = df.groupBy(bucket, *keys).agg(*[F.sum(m).alias(m) for m in measures])
    if fill is None:
        return sums
    if fill != "null" or keys or start is None or end is None:
        raise ValueError("fill='null' needs start and end and works on a series without keys")
    grid = bucket_grid(df.sparkSession, start, end, interval, bucket_col)
    return grid.join(sums, bucket_col, "left")


def bucket_grid(spark: SparkSession, start, end, interval, bucket_col: str = "bucket") -> DataFrame:
    """Every epoch-aligned bucket start ``b`` with ``start <= b < end``.

    Its size depends on the range and interval only, not on the data.
    """
    width = interval_micros(interval)
    lo, hi = epoch_micros(start), epoch_micros(end)
    first = -((-lo) // width) * width
    count = max(0, -((-(hi - first)) // width))
    return spark.range(count).select(
        F.timestamp_micros(F.lit(first) + F.col("id") * F.lit(width)).alias(bucket_col))


def count_distinct_values(df: DataFrame, by, values, alias: str) -> DataFrame:
    """Number of distinct ``values`` tuples per ``by`` key, a null counting as a value.

    Two groupings instead of ``count(DISTINCT ...)``, which skips nulls.  Both are
    partially aggregated before their shuffles, so a hot key is spread over its values
    first.
    """
    by = [by] if isinstance(by, (str, Column)) else list(by)
    values = [values] if isinstance(values, (str, Column)) else list(values)
    pairs = df.select(*by, *values).distinct()
    if not by:
        return pairs.agg(F.count(F.lit(1)).alias(alias))
    return pairs.groupBy(*by).agg(F.count(F.lit(1)).alias(alias))


def top_k(df: DataFrame, measure: str, k: int = 10, tie_break=()) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties go to the ascending ``tie_break`` columns.

    Null tie-break values sort last.  Spark plans this as a top-k per task followed by
    one merge of at most ``k`` rows per task, never a full sort.
    """
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return df.orderBy(*order).limit(int(k))
