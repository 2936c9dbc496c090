"""The metric store: Parquet rows of 10-second metrics, partitioned by metric and day.

Layout ``<store>/version=<v>/metric=<name>/day=<yyyy-mm-dd>/batch=<id>/``.  A streaming job
names its batches ``<run>-<id>``, so a micro-batch replayed after a restart replaces its own
files instead of adding them twice, and jobs with other checkpoints never replace them.

Backfills and compaction write whole days into a new version.  One small file under
``<store>/replaced`` then says from which version on a day counts, and with it all readers switch
at once: a replacement that stops before leaves the store as it was.  Streams go on in the newest
version.  When the whole store is replaced, readers no longer open older versions at all;
their folders can be deleted once no reader started before uses them.

Readers sum rows per key; they never assume one row per metric, window and key.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally import schemas as S
from streamtally.functions.columns import to_timestamp_utc, utc_day
from streamtally.sources.tables import read_output

PARTITION_COLUMNS = ("metric", "day", "batch")
WHOLE_DAY = "whole-day"
_STORED = T.StructType([*S.STORED_METRIC_SCHEMA.fields, T.StructField("version", T.StringType())])

# Versions sort as text, by their number first.
FIRST_VERSION = "000000"
_REPLACED = T.StructType([T.StructField("version", T.StringType()), T.StructField("metric", T.StringType()),
                          T.StructField("day", T.DateType())])


@dataclass(frozen=True)
class _Versions:
    """The versions of a store that readers open, and from which one on a metric's day counts."""

    live: tuple[str, ...]
    since: dict[str, str]

    def counts(self) -> Column:
        """A filter on partition columns alone, so folders are skipped before they are opened."""
        since = F.from_json(F.lit(json.dumps(self.since)), T.MapType(T.StringType(), T.StringType()))
        own = F.element_at(since, F.concat_ws("/", "metric", F.col("day").cast("string")))
        every = F.element_at(since, F.concat(F.lit("/"), F.col("day").cast("string")))
        return F.col("version") >= F.greatest(own, every, F.lit(self.live[0]))


def _versions(spark: SparkSession, store: str) -> _Versions:
    replaced = read_output(spark, f"{store}/replaced", _REPLACED)
    # At most one row for each metric and calendar day.
    latest = {(r["metric"], r["day"]): r["version"] for r in replaced.groupBy("metric", "day").agg(F.max("version").alias("version")).collect()}
    base = latest.pop((None, None), FIRST_VERSION)
    newer = {v for v in latest.values() if v > base}
    return _Versions((base, *sorted(newer)), {f"{m or ''}/{d}": v for (m, d), v in latest.items() if v > base})


def _store_frame(df: DataFrame) -> DataFrame:
    """Metric rows in store column order, with every key column present."""
    cols = []
    for field in S.METRIC_SCHEMA.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _write(rows: DataFrame, folder: str) -> None:
    """Replace the partitions that ``rows`` (with day and batch) touch in one version of a store."""
    # Route each (metric, day) to few tasks so it gets few, well-sized files; adaptive
    # execution splits a partition that is too large and merges small ones.  Rows sorted
    # by time give row groups tight time bounds, so range scans skip those outside.
    (rows.hint("rebalance", "metric", "day").sortWithinPartitions(*PARTITION_COLUMNS, "window_start")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS).parquet(folder))


def write_metrics_batch(metrics: DataFrame, store: str, batch_id: str) -> None:
    """Add metric rows as one batch; writing the same batch again replaces it."""
    rows = _store_frame(metrics).withColumn("day", utc_day("window_start")).withColumn("batch", F.lit(batch_id))
    _write(rows, f"{store}/version={_versions(metrics.sparkSession, store).live[-1]}")


def replace_days(metrics: DataFrame, store: str, names=None, days: DataFrame | None = None, everything: bool = False) -> None:
    """Write metric rows and replace every day they touch, for the metrics ``names`` (default: all).

    ``days`` (one column ``day``) may name the days instead; with ``everything`` the rows are the
    whole store.  Readers see either all old rows or all new ones.  A stream may write to the
    store before and after, but not while its days are replaced.
    """
    spark = metrics.sparkSession
    number = int(_versions(spark, store).live[-1].split("-")[0]) + 1
    version = f"{number:06}-{uuid.uuid4().hex[:12]}"
    folder = f"{store}/version={version}"
    _write(_store_frame(metrics).withColumn("day", utc_day("window_start")).withColumn("batch", F.lit(WHOLE_DAY)), folder)
    if everything:
        replaced = spark.createDataFrame([(version, None, None)], _REPLACED)
    else:
        days = read_output(spark, folder, S.STORED_METRIC_SCHEMA).select("day") if days is None else days
        metric = F.explode(F.array(*(F.lit(n).cast("string") for n in names or [None])))
        replaced = days.distinct().select(F.lit(version).alias("version"), metric.alias("metric"), F.col("day").cast("date").alias("day"))
    replaced.coalesce(1).write.mode("append").parquet(f"{store}/replaced")


def read_metric_store(spark: SparkSession, store: str) -> DataFrame:
    """All rows of a store, with its ``day`` partition column and without ``version`` and ``batch``."""
    versions = _versions(spark, store)
    folders = f"{store}/version={{{','.join(versions.live)}}}"  # a glob, as not every version has a folder
    return read_output(spark, folders, _STORED, base=store).where(versions.counts()).drop("batch", "version")


def scan_metric_range(store: DataFrame, metric: str, start=None, end=None) -> DataFrame:
    """Rows of one metric with ``start <= window_start < end`` (either bound optional).

    On a partitioned store the same bounds are put on ``day`` too, so whole day
    folders are pruned before any file is opened.
    """
    df = store.where(F.col("metric") == F.lit(metric))
    if start is not None:
        lo = to_timestamp_utc(start)
        df = df.where(F.col("window_start") >= lo)
        if "day" in df.columns:
            df = df.where(F.col("day") >= utc_day(lo))
    if end is not None:
        hi = to_timestamp_utc(end)
        df = df.where(F.col("window_start") < hi)
        if "day" in df.columns:
            df = df.where(F.col("day") <= utc_day(hi))
    return df


def compact_store(spark: SparkSession, store: str, out: str | None = None, days=None) -> None:
    """Bring ``store`` (or only its ``days``) to one row per metric, window and key.

    The rows are replaced at once, or written to another store ``out``.  Compacting again changes
    nothing.  Without ``days`` the readers' folders are one for each metric and day afterwards.
    """
    from streamtally.operators.metrics import consolidate

    rows = read_metric_store(spark, store)
    if days is None:
        replace_days(consolidate(rows.drop("day")), out or store, everything=True)
        return
    rows = rows.where(F.col("day").isin([str(d) for d in days]))
    replace_days(consolidate(rows.drop("day")), out or store, days=rows.select("day"))


def read_metric(spark: SparkSession, store: str, metric: str, start=None, end=None) -> DataFrame:
    """One metric of the store at ``store`` over ``start <= window_start < end``, pruned by partition."""
    return scan_metric_range(read_metric_store(spark, store), metric, start, end)
