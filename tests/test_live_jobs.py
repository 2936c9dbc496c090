"""Continuous jobs started by name: a chain of two, and a job that counts each message once."""

from __future__ import annotations

import os
import time

import pytest
from streamtally.plans import jobs
from streamtally.sources.tables import read_table

ONE_FILE = {"maxFilesPerTrigger": "1"}


@pytest.fixture
def tables(spark, data_root, scratch):
    """A folder of tables whose raw topic comes in five files."""
    raw = read_table(spark, f"{data_root}/odd", "access_messages").where("ts IS NULL OR ts < '2026-03-04'")
    raw.repartitionByRange(5, "ingest_ts").write.parquet(f"{scratch}/tables/access_messages.parquet")
    read_table(spark, f"{data_root}/odd", "country_centroids").write.parquet(f"{scratch}/tables/country_centroids.parquet")
    return f"{scratch}/tables"


def forget_last_batch(checkpoint):
    """Leave the checkpoint as if the job had died after writing its last batch, before noting it as done."""
    done = f"{checkpoint}/commits"
    last = max(int(n) for n in os.listdir(done) if n.isdigit())
    for name in (f"{done}/{last}", f"{done}/.{last}.crc"):
        if os.path.exists(name):
            os.remove(name)


def wait_for_batches(query, n):
    until = time.time() + 120
    while time.time() < until and query.exception() is None and sum(p["numInputRows"] > 0 for p in query.recentProgress) < n:
        time.sleep(0.2)


def test_only_enrichment_publishes(spark, scratch):
    with pytest.raises(ValueError):
        jobs.start_job(spark, "class_metrics_job", scratch, scratch, publish={"topic": "x"})
