"""Column expressions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest

from streamtally.functions import (
    floor_time, interval_micros, known, request_class, strict_bigint, utc_day, utc_hour, with_markers,
    without_markers,
)
from streamtally.operators.rollups import bucket_grid, count_distinct_values, filter_tags, resample, top_k


def test_interval_micros():
    assert interval_micros("10 seconds") == 10_000_000
    assert interval_micros("1 hour") == 3_600_000_000
    assert interval_micros("7 minutes") == 420_000_000
    assert interval_micros("1h") == 3_600_000_000
    assert interval_micros(dt.timedelta(days=1)) == 86_400_000_000
    assert interval_micros(10) == 10_000_000
    with pytest.raises(ValueError):
        interval_micros("0 seconds")
    with pytest.raises(ValueError):
        interval_micros("soon")


@pytest.mark.parametrize("segment,expected", [
    ("seg-1-v1-a1.ts", "FIRST_SEG"),
    ("seg-11-v1-a1.ts", "VIDEO_SEG"),
    ("seg-2-v1-a1.ts", "VIDEO_SEG"),
    ("index-v1-a1.m3u8", "INDEX"),
    ("index-v1-a1.m3u8?next=seg-2-v1-a1.ts", "VIDEO_SEG"),
    ("SEG-1-V1-A1.TS", "FALSE"),
    ("seg-1-v2-a1.ts", "FALSE"),
    ("poster.jpg", "FALSE"),
    ("", "FALSE"),
    (None, "FALSE"),
])
def test_request_class(spark, segment, expected):
    df = spark.createDataFrame([(segment,)], "movie_segment string")
    assert df.select(request_class().alias("c")).first().c == expected


@pytest.mark.parametrize("text,expected", [
    ("123", 123), ("-5", -5), ("007", 7), ("0", 0), ("4000000000", 4000000000),
    ("1.5", None), ("-", None), (" 12", None), ("12 ", None), ("+3", None), ("12\n", None), ("", None),
    ("99999999999999999999", None), ("１２", None), (None, None),
])
def test_strict_bigint(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(strict_bigint("t").alias("v")).first().v == expected


def test_known(spark):
    df = spark.createDataFrame([("a",), ("null",), ("NULL",), (" null",), (None,), ("",)], "k string")
    assert sorted(r.k for r in df.where(known("k")).collect()) == ["", " null", "NULL", "a"]


def test_time_buckets_are_epoch_aligned(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 23, 59, 59, 999999),), (dt.datetime(1969, 12, 31, 23, 0, 5),)],
                               "ts timestamp")
    got = df.select(floor_time("ts", "7 minutes").alias("b"), utc_hour("ts").alias("h"), utc_day("ts").alias("d")).collect()
    # 7-minute buckets count from the epoch, not from midnight.
    micros = int((dt.datetime(2026, 3, 2, 23, 59, 59, 999999) - dt.datetime(1970, 1, 1)).total_seconds() * 1e6)
    start = micros - micros % 420_000_000
    assert got[0].b == dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=start)
    assert got[0].h == dt.datetime(2026, 3, 2, 23) and got[0].d == dt.date(2026, 3, 2)
    assert got[1].h == dt.datetime(1969, 12, 31, 23) and got[1].d == dt.date(1969, 12, 31)


def test_markers_round_trip(spark):
    df = spark.createDataFrame([(None, None, None, "x"), ("a", "b", 1.5, None)],
                               "movie_name string, user_guid string, latitude double, country string")
    wire = with_markers(df)
    assert [tuple(r) for r in wire.collect()] == [("NULL", "null", "EMPTY", "x"), ("a", "b", "1.5", "null")]
    back = without_markers(wire)
    assert [tuple(r) for r in back.collect()] == [(None, None, None, "x"), ("a", "b", "1.5", None)]


def test_filter_tags(spark):
    df = spark.createDataFrame([("INDEX", "t"), ("INDEX", None), ("INDEX", "null"), ("index", "t"), ("FALSE", "t")],
                               "request_class string, token_md5 string")
    kept = filter_tags(df, {"request_class": ["INDEX", "FIRST_SEG"]}, ["token_md5"])
    assert [tuple(r) for r in kept.collect()] == [("INDEX", "t")]
    missing = filter_tags(df, {"request_class": "INDEX"}, ["token_md5"], keep_missing=True)
    assert sorted(map(tuple, missing.collect()), key=str) == sorted([("INDEX", "t"), ("INDEX", None)], key=str)


def test_count_distinct_counts_null_as_value(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", "null"), ("a", "x"), ("b", "x")], "k string, v string")
    got = {r.k: r.n for r in count_distinct_values(df, "k", "v", "n").collect()}
    assert got == {"a": 3, "b": 1}
    assert count_distinct_values(df.where("k = 'zz'"), [], "v", "n").first().n == 0


def test_top_k_tie_break(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), (None, 5), ("c", 7), ("d", 1)], "k string, v long")
    assert [tuple(r) for r in top_k(df, "v", 4, ["k"]).collect()] == [("c", 7), ("a", 5), ("b", 5), (None, 5)]
    assert top_k(df, "v", 10, ["k"]).count() == 5


def test_resample_composes(spark):
    rows = [(dt.datetime(2026, 3, 2, h, m, s), ip, n) for h in (0, 5, 23) for m in (0, 59) for s in (0, 50)
            for ip, n in (("a", 1), (None, 2), ("null", 3))]
    df = spark.createDataFrame(rows, "window_start timestamp, user_ip string, requests long")
    hourly = resample(df, "1 hour", ["user_ip"]).withColumnRenamed("bucket_start", "window_start")
    twice = resample(hourly, "1 day", ["user_ip"])
    once = resample(df, "1 day", ["user_ip"])
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_bucket_grid(spark):
    grid = bucket_grid(spark, "2026-03-02T00:30:00", "2026-03-02T03:00:00", "1 hour").collect()
    assert [r.bucket.hour for r in grid] == [1, 2]
    assert bucket_grid(spark, "2026-03-02", "2026-03-02", "1 hour").count() == 0


def test_resample_refuses_intervals_that_split_windows(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2), "a", 1)], "window_start timestamp, user_ip string, requests long")
    with pytest.raises(ValueError):
        resample(df, "15 seconds", ["user_ip"])
    filled = resample(df, "1 hour", (), fill="null", start="2026-03-02T00:00:00", end="2026-03-02T03:00:00")
    assert [(r.bucket_start.hour, r.requests) for r in filled.orderBy("bucket_start").collect()] == [
        (0, 1), (1, None), (2, None)]


def test_exact_glob_matches_only_the_given_path(tmp_path):
    import glob as pyglob

    from streamtally.sources.topics import exact_glob

    (tmp_path / "enriched.parquet").write_text("x")
    (tmp_path / "enriched.parquet.bak").write_text("x")
    pattern = exact_glob(str(tmp_path / "enriched.parquet"))
    assert pattern.endswith("enriched.parque[t]")
    assert pyglob.glob(pattern) == [str(tmp_path / "enriched.parquet")]
    assert exact_glob("/data/topic/") == "/data/topi[c]"
    assert exact_glob("/data/*/part-*.parquet") == "/data/*/part-*.parquet"
