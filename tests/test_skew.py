"""A log where one token and one address carry a third of all requests gives exact results."""

from __future__ import annotations

import collections
import datetime as dt
import random


from streamtally.operators import dashboards as D
from streamtally.operators import profiles as P
from streamtally.operators.metrics import compute_metrics
from streamtally.schemas import ENRICHED_SCHEMA


def _skewed_log(spark, n=30000):
    rnd = random.Random(11)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        token = "hot-token" if hot else f"t{rnd.randint(0, 2000)}"
        ip = "100.64.17.1" if hot else f"10.0.{rnd.randint(0, 50)}.{rnd.randint(0, 250)}"
        guid = f"u{rnd.randint(0, 300)}"
        ts = base + dt.timedelta(seconds=rnd.randint(0, 3 * 86400 - 1), microseconds=rnd.randint(0, 999999))
        cls = rnd.choice(["INDEX", "FIRST_SEG", "VIDEO_SEG", "FALSE"])
        rows.append((ts, "ovod", "m1", "Title", None, cls, None, guid, ip, None, None, "valid", rnd.randint(0, 10**6),
                     None, "DE", 51.0, 10.0, "isp", token))
    return spark.createDataFrame(rows, ENRICHED_SCHEMA).repartition(8), rows


def test_hot_keys_aggregate_exactly(spark):
    log, rows = _skewed_log(spark)
    metrics = compute_metrics(log, ["token", "user_guid"]).cache()
    got = {(r.window_start, r.token_md5, r.user_ip): r.requests
           for r in metrics.where("metric = 'token'").collect()}
    want = collections.Counter()
    for r in rows:
        micros = int((r[0] - dt.datetime(1970, 1, 1)).total_seconds() * 1e6) // 10_000_000 * 10_000_000
        want[(dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros), r[18], r[8])] += 1
    assert got == dict(want)

    spread = {r.token_md5: r.spread for r in D.top_tokens_by_ips(metrics, interval=None, k=10**6).collect()}
    assert spread["hot-token"] == 1
    profile = {r.token_md5: r for r in P.token_sharing_profile(metrics).collect()}
    assert profile["hot-token"].requests == len(rows) // 3
    accounts = {r[7] for r in rows if r[18] == "hot-token"}
    assert profile["hot-token"].accounts == len(accounts)
    first = D.top_ips_by_requests(compute_metrics(log, ["user_ip"]), k=3).first()
    per_day = collections.Counter(r[0].date() for r in rows if r[8] == "100.64.17.1")
    assert (first.user_ip, first.requests) == ("100.64.17.1", max(per_day.values()))
