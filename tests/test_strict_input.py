"""Input that only looks valid: JSON, number text, empty days, and restarts by name."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from streamtally.functions.columns import number_text
from streamtally.operators.dashboards import watch_seconds_series
from streamtally.plans.__main__ import main
from streamtally.sources.metric_store import read_metric_store, replace_days

# Made-up broken messages: trailing text, two objects, single quotes, a value that JSON lacks.
BROKEN = ['{"city": "Rome"} x', '{"city": "Rome"}{"city": "Oslo"}', "{'city': 'Rome'}", '{"city": NaN}', "", None,
          '{"city": "Rome"}, {"city": "Oslo"}', '{"city": "Rome"}] junk', '{"city": "Rome"}]', '{"city": "Rome"}} ]', '{"city": "Rome"}, "w": 1}]']
FINE = ['{"city": "Rome"}', '{"city": "a } ] b", "other": [1, {"x": []}]}']


@pytest.mark.parametrize("text, number", [("41.5", 41.5), ("-3", -3.0), (" 1e2 ", 100.0), ("41d", None), ("0x1p3", None),
                                          ("NaN", None), ("", None), (None, None)])
def test_number_text(spark, text, number):
    assert spark.createDataFrame([(text,)], "t string").select(number_text("t")).first()[0] == number


def test_last_bucket_is_whole(spark):
    at = lambda m: dt.datetime(2026, 3, 2, 10, m, tzinfo=dt.timezone.utc)
    store = spark.createDataFrame([("index", "VIDEO_SEG", at(5), 1), ("index", "VIDEO_SEG", at(50), 1)],
                                  "metric string, request_class string, window_start timestamp, requests long")
    assert [r.watch_seconds for r in watch_seconds_series(store, "2026-03-02T10:00:00", "2026-03-02T10:30:00").collect()] == [12]


def test_replacing_a_day_clears_metrics_without_rows(spark, scratch):
    at = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)
    rows = lambda *names: spark.createDataFrame([(n, at, 1) for n in names], "metric string, window_start timestamp, requests long")
    replace_days(rows("index", "country"), f"{scratch}/store", ["index", "country"])
    replace_days(rows("index"), f"{scratch}/store", ["index", "country"])
    assert [r.metric for r in read_metric_store(spark, f"{scratch}/store").collect()] == ["index"]


def test_a_job_started_twice_by_name_resumes(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    topic = f"{scratch}/topic"
    start = lambda: main(["class_metrics_job", tables, "--work-dir", f"{scratch}/work", "--topic", topic])
    total = lambda: read_metric_store(spark, f"{scratch}/work/class_metrics_job/store").agg(F.sum("requests")).first()[0]
    messages = spark.read.parquet(f"{tables}/enriched_messages.parquet")
    messages.write.parquet(topic)
    start()
    first = total()
    start()
    assert total() == first
    messages.write.mode("append").parquet(topic)
    start()
    assert total() == 2 * first
