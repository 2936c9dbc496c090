"""Sessions, startup delays, retention and peaks on small made-up logs, against row-by-row versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from streamtally.operators.playback import peak_viewers, playback_sessions, retention_curve, startup_delays
from streamtally.operators.traffic import carrier_traffic, reconcile

from conftest import norm_rows

START = dt.datetime(2026, 3, 2, 23, 50)
LOG = ("topic_partition int, msg_offset long, ts timestamp, token_md5 string, movie_name string, request_class string, "
       "organization string, movie_segment string, country string, body_bytes_sent long")


def made_up_log(n=3000, seed=4):
    """Requests of few viewers around midnight; one token has most of them, and a tenth is read twice."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        token = rng.choice(["hot"] * 6 + ["a", "b", "null", None, ""])
        rows.append((rng.randrange(3), i, START + dt.timedelta(seconds=rng.randrange(0, 9000) if token != "hot" else rng.randrange(9000) * 2),
                     token, rng.choice(["one", "one", "Two", "null", None]), rng.choice(["INDEX", "FIRST_SEG", "VIDEO_SEG", "VIDEO_SEG", "FALSE", None]),
                     rng.choice(["net", "Net ", None]), rng.choice(["seg-%d-v1-a1.ts" % rng.choice([0, 1, 10, 11, 95, 4000]), "poster.jpg", None]),
                     rng.choice(["DE", "de", None, ""]), rng.choice([None, 5, 2**40])))
    return rows + rows[::10]


def viewed(rows, classes):
    """Distinct messages per token and title, in time order."""
    groups = {}
    for r in sorted(set(rows), key=lambda r: (r[2], r[1])):
        if r[3] not in (None, "null") and r[4] not in (None, "null") and r[5] in classes:
            groups.setdefault((r[3], r[4]), []).append(r)
    return groups


def sessions(rows, gap):
    out = []
    for key, requests in viewed(rows, ("INDEX", "FIRST_SEG", "VIDEO_SEG")).items():
        playlists, last = {r[2] for r in requests if r[5] == "INDEX"}, None
        for r in requests:
            if last is None or (r[2] != last and (r[2] in playlists or r[2] - last > gap)):
                out.append([*key, r[2], r[2], r[2] in playlists, 0])
            last = out[-1][3] = r[2]
            out[-1][5] += r[5] != "INDEX"
    return norm_rows([(*s, 6 * s[5]) for s in out])


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(made_up_log(), LOG).repartition(5)


@pytest.mark.parametrize("gap, block", [("30 seconds", "1 hour"), ("30 seconds", "30 seconds"), ("30 seconds", "10 days"), ("5 minutes", "7 minutes")])
def test_sessions_do_not_depend_on_blocks(log, gap, block):
    want = sessions(made_up_log(), dt.timedelta(seconds=300 if gap == "5 minutes" else 30))
    assert norm_rows(playback_sessions(log, gap, block=block).collect()) == want


def test_a_session_may_last_for_many_blocks(spark):
    rows = [(0, i, START + dt.timedelta(seconds=6 * i), "t", "m", "VIDEO_SEG", *[None] * 4) for i in range(500)]
    got = playback_sessions(spark.createDataFrame(rows, LOG), block="1 minute").collect()
    assert [tuple(r)[2:] for r in got] == [(rows[0][2], rows[-1][2], False, 500, 3000)]


def test_blocks_shorter_than_a_gap_are_refused(log):
    with pytest.raises(ValueError):
        playback_sessions(log, "2 hours")
    with pytest.raises(ValueError):
        startup_delays(log, "2 hours")


@pytest.mark.parametrize("block", ["30 seconds", "1 hour"])
def test_startup_delays_equal_a_search(log, block):
    groups = {}
    for requests in viewed(made_up_log(), ("INDEX", "FIRST_SEG")).values():
        for start in (r for r in requests if r[5] == "INDEX"):
            waits = [(r[2] - start[2]).total_seconds() for r in requests if r[5] == "FIRST_SEG" and r[2] >= start[2]]
            groups.setdefault((start[2].date(), start[6]), []).append(min(waits) if waits and min(waits) <= 30 else None)
    want = []
    for key, found in groups.items():
        waits = sorted(w for w in found if w is not None)
        rank = lambda percent: waits[-(-percent * len(waits) // 100) - 1] if waits else None
        want.append((*key, len(found), found.count(None), rank(50), rank(95)))
    assert norm_rows(startup_delays(log, block=block).collect()) == norm_rows(want)


def test_retention_falls_towards_the_end(log):
    curve = retention_curve(log).orderBy("movie_name", "minute").collect()
    reached = {}
    for r in made_up_log():
        if r[3] not in (None, "null") and r[4] not in (None, "null") and r[7] and r[7].startswith("seg-") and not r[7].startswith("seg-0"):
            minute = (int(r[7].split("-")[1]) - 1) // 10
            reached.setdefault(r[4], {}).setdefault(minute, set()).add(r[3])
    want = []
    for movie, minutes in reached.items():
        everyone = set().union(*minutes.values())
        for m in minutes:
            viewers = len(set().union(*(v for k, v in minutes.items() if k >= m)))
            want.append((movie, m, viewers, viewers / len(everyone)))
    assert norm_rows(curve) == norm_rows(want)


@pytest.mark.parametrize("name, minute", [("seg-000000011-v1-a1.ts", 1), ("seg-0000000011-v1-a1.ts", None), ("seg-0-v1-a1.ts seg-21-v1-a1.ts", 2),
                                          ("seg-999999999-v1-a1.ts", 99999999), ("seg-1-v2-a1.ts", None), ("SEG-1-v1-a1.ts", None)])
def test_segment_numbers(spark, name, minute):
    row = (0, 0, START, "t", "m", None, None, name, None, None)
    assert [r.minute for r in retention_curve(spark.createDataFrame([row], LOG)).collect()] == ([] if minute is None else [minute])


def test_peak_takes_the_earliest_of_equal_windows(spark):
    at = lambda s: START.replace(hour=10) + dt.timedelta(seconds=s)
    rows = [("user", at(s), t, c) for s, t, c in [
        (0, "a", "INDEX"), (10, "a", "INDEX"), (10, "b", "VIDEO_SEG"), (10, "b", "INDEX"), (20, "c", "INDEX"), (20, "d", "INDEX"),
        (30, "a", "FALSE"), (30, "b", "INDEX"), (30, "null", "INDEX"), (30, None, "INDEX")]]
    store = spark.createDataFrame(rows * 2, "metric string, window_start timestamp, token_md5 string, request_class string")
    assert [tuple(r) for r in peak_viewers(store).collect()] == [(at(0).date(), 2, at(10))]


def test_subtotals_add_up(log):
    rows = carrier_traffic(log).collect()
    total = [r for r in rows if r.all_days and r.all_countries and r.all_organizations]
    assert len(total) == 1 and total[0].requests == 3000
    subsets = {}
    for r in rows:
        sums = subsets.setdefault((r.all_days, r.all_countries, r.all_organizations), [0, 0])
        sums[0] += r.requests
        sums[1] += r.bytes_sent
    assert len(subsets) == 8 and set(map(tuple, subsets.values())) == {(3000, total[0].bytes_sent)}
    # A missing country is a value beside the subtotal over all countries.
    assert len([r for r in rows if r.country is None and not r.all_countries and r.all_days and r.all_organizations]) == 1


def test_lost_and_doubled_writes_both_show(spark):
    """A lost row and a doubled one of equal size leave the totals alone, but not the report."""
    columns = "metric string, window_start timestamp, user_ip string, requests long, bytes_sent long"
    row = lambda metric, second, ip, n: (metric, START + dt.timedelta(seconds=second), ip, *((None, n) if metric == "ip_byte" else (n, None)))
    right = [row("user_ip", 0, "x", 3), row("user_ip", 0, None, 3), row("user_ip", 10, "y", 1), row("ip_byte", 0, "x", 9)]
    wrong = [row("user_ip", 0, "x", 1), row("user_ip", 0, "x", 2), row("user_ip", 0, None, 3), row("user_ip", 0, None, 1),
             row("ip_byte", 0, "x", 9), row("ip_byte", 0, "z", 4)]
    fill = lambda rows: spark.createDataFrame(rows, columns).select("*", *(
        F.lit(None).cast("double" if c in ("latitude", "longitude") else "string").alias(c) for c in (
            "country", "latitude", "longitude", "token_md5", "request_class", "status", "user_guid", "movie_name", "up_route", "organization")))
    got = {r.metric: tuple(r)[2:] for r in reconcile(fill(right), fill(wrong)).collect()}
    assert got == {"user_ip": (7, 7, 1, 1), "ip_byte": (9, 13, 0, 4)}
    assert {tuple(r)[4:] for r in reconcile(fill(right), fill(right)).collect()} == {(0, 0)}
