"""The metric store: replaced days switch at once, and compaction leaves few folders to open."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from streamtally.sources.metric_store import compact_store, read_metric_store, replace_days, write_metrics_batch

DAYS = [dt.datetime(2026, 3, d, 10) for d in (2, 3, 4)]


@pytest.fixture
def rows(spark):
    def build(requests, days=DAYS, metrics=("index", "user_ip")):
        return spark.createDataFrame([(m, d, requests) for m in metrics for d in days], "metric string, window_start timestamp, requests long")
    return build


def totals(spark, store):
    sums = read_metric_store(spark, store).groupBy("metric", "day").agg(F.sum("requests").alias("n")).collect()
    return {(r.metric, r.day.day): r.n for r in sums}


def opened_folders(spark, store):
    files = read_metric_store(spark, store).select(F.input_file_name().alias("f")).distinct().collect()
    return {os.path.dirname(r.f) for r in files}


def test_a_replacement_that_stops_halfway_changes_nothing(spark, rows, scratch):
    for batch in range(3):
        write_metrics_batch(rows(1), scratch, f"run-{batch}")
    before = totals(spark, scratch)
    assert set(before.values()) == {3}

    lost = spark.range(1).select(F.raise_error(F.lit("stopped")).cast("date").alias("day"))
    with pytest.raises(Exception, match="stopped"):  # the new rows are written, the switch is not
        replace_days(rows(7, DAYS[:1]), scratch, days=lost)
    assert len(glob.glob(f"{scratch}/version=*")) == 2
    assert totals(spark, scratch) == before
    replace_days(rows(7, DAYS[:1]), scratch)
    assert totals(spark, scratch) == {k: 7 if k[1] == 2 else 3 for k in before}


def test_streams_go_on_after_a_replacement(spark, rows, scratch):
    write_metrics_batch(rows(1), scratch, "run-0")
    replace_days(rows(5, DAYS[:1], ["index"]), scratch, ["index"])
    write_metrics_batch(rows(1), scratch, "run-1")
    write_metrics_batch(rows(1), scratch, "run-1")  # replayed
    assert totals(spark, scratch) == {("index", 2): 6, ("index", 3): 2, ("index", 4): 2, ("user_ip", 2): 2, ("user_ip", 3): 2, ("user_ip", 4): 2}


def test_compaction_leaves_one_folder_for_each_metric_and_day(spark, rows, scratch):
    for batch in range(4):
        write_metrics_batch(rows(1), scratch, f"run-{batch}")
    before = totals(spark, scratch)
    assert len(opened_folders(spark, scratch)) == 24
    compact_store(spark, scratch, days=["2026-03-03"])
    assert len(opened_folders(spark, scratch)) == 18 and totals(spark, scratch) == before
    compact_store(spark, scratch)
    assert len(opened_folders(spark, scratch)) == 6 and totals(spark, scratch) == before
    assert read_metric_store(spark, scratch).count() == 6
