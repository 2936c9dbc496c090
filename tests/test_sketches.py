"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamtally.functions import known
from streamtally.operators import sketches as K
from streamtally.sources.tables import read_table


def _store(spark, data_root, scale="sf0.1"):
    return read_table(spark, f"{data_root}/{scale}", "metric_rows")


PLAYS = "metric = 'user' AND request_class IN ('INDEX', 'FIRST_SEG', 'VIDEO_SEG')"


def _exact(rows, by, value):
    """Distinct known values per group; empty text is a value."""
    return rows.groupBy(*by).agg(F.count_distinct(F.when(known(value), F.col(value))).alias("exact"))


def _assert_close(estimates, exact, by, column):
    both = estimates.join(exact, by, "full") if by else estimates.crossJoin(exact)  # one row each
    off = F.abs(F.col(column) - F.col("exact")) > 0.05 * F.col("exact")
    assert both.where(F.col(column).isNull() | F.col("exact").isNull() | off).collect() == []
    assert both.count() > 0


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_distinct_counts_within_five_percent(spark, data_root, scale):
    store = _store(spark, data_root, scale)
    _assert_close(K.approx_active_viewers(store), _exact(store.where(PLAYS), [], "token_md5"), [], "viewers")
    _assert_close(K.approx_distinct_ips_per_token(store),
                  _exact(store.where((F.col("metric") == "token") & known("token_md5")), ["token_md5"], "user_ip"), ["token_md5"], "ips")
    titles = store.where((F.col("metric") == "ovod") & known("movie_name")).withColumn("day", F.to_date("window_start"))
    _assert_close(K.approx_daily_viewers_per_movie(store), _exact(titles, ["day", "movie_name"], "token_md5"), ["day", "movie_name"], "viewers")


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_rolling_audience_within_five_percent(spark, data_root, scratch, scale):
    rows = _store(spark, data_root, scale).where(PLAYS).where(known("token_md5"))
    seen = {}
    for r in rows.select(F.to_date("window_start").alias("day"), "token_md5").distinct().collect():
        seen.setdefault(r.day, set()).add(r.token_md5)
    K.store_daily_audience(rows, scratch)
    got = {r.day: r for r in K.rolling_audience(K.read_daily_audience(spark, scratch)).collect()}
    assert set(got) == set(seen)
    for day, row in got.items():
        for n in (1, 7, 30):
            exact = len(set().union(*(v for d, v in seen.items() if 0 <= (day - d).days < n)))
            assert abs(row[f"viewers_{n}d"] - exact) <= 0.05 * exact


def test_a_stored_day_is_replaced_alone(spark, scratch):
    def day(n, tokens):
        return spark.createDataFrame([("user", dt.datetime(2026, 3, n, 5), "INDEX", t) for t in tokens],
                                     "metric string, window_start timestamp, request_class string, token_md5 string")

    K.store_daily_audience(day(2, ["a", "b", ""]), scratch)
    K.store_daily_audience(day(4, ["b", "c"]), scratch)
    K.store_daily_audience(day(4, ["b", "c", "d", "d"]), scratch)
    days = K.read_daily_audience(spark, scratch)
    between = lambda first, last: round(K.audience_between(days, f"2026-03-{first:02}", f"2026-03-{last:02}").first().viewers)
    assert [between(2, 2), between(3, 3), between(3, 4), between(1, 9)] == [3, 0, 3, 5]
    assert sorted((str(r.day), round(r.viewers_1d), round(r.viewers_7d)) for r in K.rolling_audience(days).collect()) == [
        ("2026-03-02", 3, 3), ("2026-03-04", 3, 5)]


def test_approx_over_empty_range_is_zero(spark, data_root):
    assert K.approx_active_viewers(_store(spark, data_root), "2030-01-01", "2030-01-02").first().viewers == 0.0


def test_heavy_hitters_bounds(spark, data_root):
    store = _store(spark, data_root)
    rows = store.where((F.col("metric") == "user_ip") & known("user_ip"))
    sums = {r.user_ip: r.n for r in rows.groupBy("user_ip").agg(F.sum("requests").alias("n")).collect()}
    total = sum(sums.values())
    got = {r.user_ip: r.requests for r in K.approx_heavy_hitter_ips(store).collect()}
    for ip, n in sums.items():
        if n >= 0.01 * total:
            assert ip in got
        if n < 0.005 * total:
            assert ip not in got
    for ip, est in got.items():
        assert abs(est - sums[ip]) <= 0.01 * sums[ip]


def test_heavy_hitters_of_a_store_without_requests(spark):
    df = spark.createDataFrame([("user_ip", f"ip{i}", 0) for i in range(300)], "metric string, user_ip string, requests long")
    assert K.approx_heavy_hitter_ips(df).collect() == []


def test_small_groups_are_within_five_percent(spark):
    df = spark.range(1_500_000).selectExpr("id % 100000 AS g", "CAST(id AS STRING) AS v")
    off = df.groupBy("g").agg(K._approx_distinct(F.col("v")).alias("n")).where("abs(n - 15) > 0.75")
    assert off.count() == 0
