"""Cohorts, related titles, impossible travel, outages and forecasts on made-up logs, against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import random

import pytest

from streamtally.operators import audience
from streamtally.operators.capacity import host_outage_hours, traffic_forecast
from streamtally.operators.travel import impossible_travel
from streamtally.plans import viewing

from conftest import norm_rows

START = dt.datetime(2026, 3, 2)
RAW = "topic_partition int, msg_offset long, ts timestamp, value string"
PLACES = {"DE": (51.0, 9.0), "FR": (46.0, 2.0), "AU": (-27.0, 133.0), "US": (38.0, -97.0)}


def message(i, ts, user="u", country=None, host=None):
    return 0, i, ts, json.dumps({"country": country, "host": host, "user_info": {"user_guid": user}})


def test_accounts_return_to_their_first_day(spark):
    seen = [("a", 0), ("a", 2), ("a", 2), ("b", 0), ("c", 1), ("c", 2), ("null", 0), ("", 0), (None, 1)]
    store = spark.createDataFrame([("user_guid", u, START + dt.timedelta(days=d, hours=23)) for u, d in seen] + [("user_ip", "x", START)],
                                  "metric string, user_guid string, window_start timestamp")
    day = lambda d: (START + dt.timedelta(days=d)).date()
    assert norm_rows(audience.return_cohorts(store).collect()) == norm_rows([(day(0), 0, 2, 1.0), (day(0), 2, 1, 0.5), (day(1), 0, 1, 1.0), (day(1), 1, 1, 1.0)])
    assert audience.return_cohorts(store.limit(0)).collect() == []


@pytest.mark.parametrize("piece", [1, 3, 256])
def test_related_titles_do_not_depend_on_pieces(spark, monkeypatch, piece):
    """Two tokens have seen every title, the others few."""
    monkeypatch.setattr(audience, "PIECE", piece)
    rng = random.Random(piece)
    titles = [f"film {i}" for i in range(14)]
    views = {(m, t) for m in titles for t in ("all", "too")} | {(rng.choice(titles), f"t{rng.randrange(12)}") for _ in range(60)}
    store = spark.createDataFrame([("ovod", m, t) for m, t in views] * 2 + [("ovod", "null", "all"), ("ovod", None, "too"), ("ovod", "film 1", "")],
                                  "metric string, movie_name string, token_md5 string")
    viewers = {m: {t for n, t in views if n == m} for m in titles}
    want = []
    for m in titles:
        others = [(len(viewers[m] & viewers[o]) / len(viewers[m] | viewers[o]), len(viewers[m] & viewers[o]), o) for o in titles if o != m]
        best = sorted((x for x in others if x[1] >= 3), key=lambda x: (-x[0], -x[1], x[2]))[:4]
        want += [(m, i, o, common, similarity) for i, (similarity, common, o) in enumerate(best, 1)]
    assert norm_rows(audience.watched_together(store, min_common=3, k=4).collect()) == norm_rows(want)


def kilometres(a, b):
    (p, q), (r, s) = (map(math.radians, PLACES[c]) for c in (a, b))
    return 6371 * math.acos(min(1.0, math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(q - s)))


@pytest.mark.parametrize("block", ["1 minute", "1 hour", "30 days"])
def test_travel_does_not_depend_on_blocks(spark, block):
    rng = random.Random(8)
    rows = [message(i, START + dt.timedelta(minutes=rng.randrange(9000)), rng.choice(["hot", "hot", "b", "null", "", None]),
                    rng.choice(["DE", "DE", "FR", "AU", "US", "xx", None])) for i in range(500)]
    rows += rows[:50] + [(0, 900, START, "{no json"), (0, 901, None, rows[0][3]), (0, 902, START, None)]
    countries = spark.createDataFrame([(c, *at) for c, at in PLACES.items()], "country string, latitude double, longitude double")
    requests = sorted({(u, ts, c) for _, i, ts, v in rows if i < 900 for o in [json.loads(v)]
                       for u, c in [(o["user_info"]["user_guid"], o["country"])] if u in ("hot", "b") and c in PLACES})
    want = []
    for (u, t, c), (v, later, d) in itertools.pairwise(requests):
        if u == v and c != d and kilometres(c, d) > 1000 * (later - t).total_seconds() / 3600:
            want.append((u, t, c, later, d, kilometres(c, d)))
    got = impossible_travel(spark.createDataFrame(rows, RAW), countries, block=block).collect()
    assert want and norm_rows(r[:5] for r in got) == norm_rows(r[:5] for r in want)
    assert [r[5] for r in norm_rows(got)] == pytest.approx([r[5] for r in norm_rows(want)])


def test_travel_parses_each_message_once(spark, sf001):
    plan = viewing.impossible_travel(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_silent_hours_are_outages(spark):
    """A host with four messages at noon of each day falls silent once, then is slow; a second host keeps the log going."""
    at = lambda day: START + dt.timedelta(days=day, hours=12)
    served = {d: 4 for d in range(9)} | {7: 0, 8: 1}
    rows = [(0, 100 * d + i, at(d), message(0, None, host="h")[3]) for d, n in served.items() for i in range(n)]
    rows += rows + [(1, 0, at(8) + dt.timedelta(hours=1), message(0, None, host="other")[3]), (1, 1, at(8), "{no json"), (1, 2, at(9), message(0, None)[3])]
    log = spark.createDataFrame(rows, RAW)
    assert norm_rows(host_outage_hours(log).collect()) == [("h", at(7), 0, 4), ("h", at(8), 1, 4)]
    assert norm_rows(host_outage_hours(log, min_share=0.25).collect()) == [("h", at(7), 0, 4)]
    assert host_outage_hours(log.limit(0)).collect() == []


def test_forecast_learns_hours_and_weekdays(spark):
    """Traffic that is a product of hour and weekday for three weeks is forecast exactly."""
    rows = [(0, i, START + dt.timedelta(hours=h)) for i, h in enumerate(
        h for h in range(21 * 24) for _ in range((1 + h % 24 // 12) * (1 + (h // 24 % 7 > 4))))]
    log = spark.createDataFrame(rows + rows[::3] + [(1, 0, None)], "topic_partition int, msg_offset long, ts timestamp")
    got = traffic_forecast(log).orderBy("hour").collect()
    assert [r.hour for r in got] == [START + dt.timedelta(hours=h) for h in range(14 * 24, 28 * 24)]
    expected = [(1 + h % 24 // 12) * (1 + (h // 24 % 7 > 4)) for h in range(14 * 24)]
    assert [r.requests for r in got] == expected[:168] + [None] * 168
    assert [r.forecast for r in got] == pytest.approx(expected)


def test_forecast_of_short_and_empty_logs(spark):
    log = spark.createDataFrame([(0, 0, START), (0, 1, START + dt.timedelta(days=1))], "topic_partition int, msg_offset long, ts timestamp")
    got = traffic_forecast(log).orderBy("hour").collect()
    assert len(got) == 336 and {r.forecast for r in got[:168]} == {0.0} and sum(r.requests for r in got[:168]) == 2
    assert sum(r.forecast for r in got[168:]) == pytest.approx(7)  # one message a day so far
    assert traffic_forecast(log.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_the_week_before(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    backtest = viewing.traffic_forecast(spark, tables).where("requests IS NOT NULL").collect()
    positions = spark.read.parquet(f"{tables}/access_messages.parquet").where("ts IS NOT NULL").select("topic_partition", "msg_offset", "ts").distinct()
    before = {}
    for r in positions.collect():
        hour = r.ts.replace(minute=0, second=0, microsecond=0)
        before[hour] = before.get(hour, 0) + 1
    repeated = sum(abs(r.requests - before.get(r.hour - dt.timedelta(days=7), 0)) for r in backtest)
    assert sum(abs(r.requests - r.forecast) for r in backtest) <= repeated
