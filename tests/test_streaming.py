"""Streaming jobs equal the batch computation, survive a stop, and do not double a replayed batch."""

from __future__ import annotations

import collections
import os

from pyspark.sql import functions as F

from streamtally.operators.codec import decode_enriched
from streamtally.operators.metrics import METRICS, compute_metrics, consolidate
from streamtally.plans.jobs import METRIC_JOBS
from streamtally.sources.metric_store import read_metric_store
from streamtally.sources.tables import read_table
from streamtally.streaming.jobs import enriched_records, enrichment_rejects, run_enrich_stream, run_metric_stream

from conftest import norm_rows


def _split_topic(spark, tables, name, folder, pieces):
    """Write the table as ``pieces`` files, in offset order, to feed a stream file by file."""
    df = read_table(spark, tables, name)
    df.repartitionByRange(pieces, "topic_partition", "msg_offset").write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _store_sums(spark, store, columns):
    return norm_rows(consolidate(read_metric_store(spark, store).select(*columns)).collect())


def test_metric_stream_resumes_without_loss_or_doubles(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    staged = f"{scratch}/staged"
    files = _split_topic(spark, tables, "enriched_messages", staged, 6)
    topic = f"{scratch}/topic"
    os.makedirs(topic)
    # First run sees half the files, then stops.
    for f in files[:3]:
        os.link(f"{staged}/{f}", f"{topic}/{f}")
    job = METRIC_JOBS["combined_metrics_job"]
    run_metric_stream(spark, topic, f"{scratch}/store", f"{scratch}/ck", job.metrics, max_files_per_trigger=1)
    # The rest arrives; the job resumes from its checkpoint.
    for f in files[3:]:
        os.link(f"{staged}/{f}", f"{topic}/{f}")
    run_metric_stream(spark, topic, f"{scratch}/store", f"{scratch}/ck", job.metrics, max_files_per_trigger=1)
    # Forget the last commit, as if the job died after writing its output: the batch is replayed.
    commits = f"{scratch}/ck/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    run_metric_stream(spark, topic, f"{scratch}/store", f"{scratch}/ck", job.metrics, max_files_per_trigger=1)

    log, _ = decode_enriched(read_table(spark, tables, "enriched_messages"))
    want = norm_rows(compute_metrics(log, job.metrics).select(*job.columns).collect())
    assert _store_sums(spark, f"{scratch}/store", job.columns) == want
    batches = read_metric_store(spark, f"{scratch}/store")
    assert batches.count() >= len(want)


def test_metric_stream_counts_late_rows(spark, scratch):
    """A row far behind the newest time still counts in its own window."""
    late = [(1, 0, "2026-03-05 00:00:00", '{"index": "INDEX", "user_ip": "1.1.1.1"}'),
            (2, 0, "2026-03-01 00:00:05", '{"index": "INDEX", "user_ip": "1.1.1.1"}')]
    df = spark.createDataFrame(late, "msg_offset long, topic_partition int, ts string, value string")
    df = df.withColumn("ts", F.to_timestamp("ts"))
    topic = f"{scratch}/topic"
    df.limit(1).write.parquet(f"{topic}/a")
    df.where("msg_offset = 2").write.parquet(f"{topic}/b")
    run_metric_stream(spark, f"{topic}/*/*.parquet", f"{scratch}/store", f"{scratch}/ck", ["index"],
                      max_files_per_trigger=1)
    got = read_metric_store(spark, f"{scratch}/store").select("window_start", "requests").collect()
    assert sorted(str(r.window_start) for r in got) == ["2026-03-01 00:00:00", "2026-03-05 00:00:00"]


def test_every_count_metric_sums_to_the_log(spark, data_root):
    tables = f"{data_root}/sf0.01"
    log, _ = decode_enriched(read_table(spark, tables, "enriched_messages"))
    total = log.count()
    located = log.where("latitude IS NOT NULL").count()
    sums = {r.metric: (r.requests, r.bytes) for r in compute_metrics(log).groupBy("metric").agg(
        F.sum("requests").alias("requests"), F.sum("bytes_sent").alias("bytes")).collect()}
    assert set(sums) == {m.name for m in METRICS}
    for m in METRICS:
        if m.measure == "bytes_sent":
            want_bytes = log.agg(F.coalesce(F.sum("body_bytes_sent"), F.lit(0))).first()[0]
            assert sums[m.name] == (None, want_bytes)
        else:
            assert sums[m.name][0] == (located if m.located_only else total)


def test_watermarked_stream_emits_closed_windows_and_drops_late_rows(spark, scratch):
    """Append mode: windows appear once closed; a row behind the watermark is not counted."""
    from streamtally.streaming.jobs import run_watermarked_metric_stream

    def batch(rows, folder):
        df = spark.createDataFrame(rows, "msg_offset long, topic_partition int, ts string, value string")
        df.withColumn("ts", F.to_timestamp("ts")).write.parquet(f"{scratch}/topic/{folder}")

    msg = '{"index": "INDEX"}'
    stream = dict(source=f"{scratch}/topic/*/*.parquet", out=f"{scratch}/out", checkpoint=f"{scratch}/ck",
                  metrics=["index"], lateness="10 minutes")
    # Each group of rows arrives in its own run; the watermark carries over in the checkpoint.
    for folder, rows in (("a", [(1, 0, "2026-03-02 00:00:01", msg), (2, 0, "2026-03-02 00:00:03", msg)]),
                         ("b", [(3, 0, "2026-03-02 01:00:00", msg)]),
                         # An hour behind the newest time with ten minutes allowed: dropped.
                         ("c", [(4, 0, "2026-03-02 00:00:05", msg)]),
                         ("d", [(5, 0, "2026-03-02 03:00:00", msg)])):
        batch(rows, folder)
        run_watermarked_metric_stream(spark, **stream)
    got = sorted((str(r.window_start), r.requests) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [("2026-03-02 00:00:00", 2), ("2026-03-02 01:00:00", 1)]


def test_resampled_metric_equals_metric_at_the_wider_width(spark, data_root):
    from streamtally.operators.rollups import resample

    log, _ = decode_enriched(read_table(spark, f"{data_root}/odd", "enriched_messages"))
    narrow = compute_metrics(log, ["user_ip", "ip_byte"], "10 seconds")
    wide = compute_metrics(log, ["user_ip", "ip_byte"], "7 minutes")
    resampled = resample(narrow, "7 minutes", ["metric", "user_ip"], ("requests", "bytes_sent"))
    got = norm_rows(resampled.select("bucket_start", "metric", "user_ip", "requests", "bytes_sent").collect())
    want = norm_rows(wide.select("window_start", "metric", "user_ip", "requests", "bytes_sent").collect())
    assert got == want


def test_outputs_without_rows_read_as_empty(spark, scratch):
    """A run without rejected messages leaves no quarantine folder; it reads as empty."""
    from streamtally.schemas import COUNTRY_SCHEMA, RAW_MESSAGES_SCHEMA

    rows = [(1, 0, None, __import__("datetime").datetime(2026, 3, 2), '{"user_info": {}, "country": "DE"}')]
    spark.createDataFrame(rows, RAW_MESSAGES_SCHEMA).write.parquet(f"{scratch}/raw")
    countries = spark.createDataFrame([("DE", 51.0, 10.0)], COUNTRY_SCHEMA)
    run_enrich_stream(spark, f"{scratch}/raw", countries, f"{scratch}/out", f"{scratch}/ck")
    assert enrichment_rejects(spark, f"{scratch}/out").count() == 0
    assert [r.latitude for r in enriched_records(spark, f"{scratch}/out").collect()] == [51.0]
    assert read_metric_store(spark, f"{scratch}/never-written").count() == 0


def test_processing_clock_stamps_arrival_time(spark, data_root, scratch):
    import datetime as dt

    import pytest

    with pytest.raises(ValueError):
        run_metric_stream(spark, f"{scratch}/none", f"{scratch}/s0", f"{scratch}/c0", ["index"], clock="wall")
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=10)
    tables = f"{data_root}/odd"
    run_metric_stream(spark, f"{tables}/enriched_messages.parquet", f"{scratch}/store", f"{scratch}/ck", ["index"],
                      clock="processing")
    rows = read_metric_store(spark, f"{scratch}/store")
    decodable, _ = decode_enriched(read_table(spark, tables, "enriched_messages"))
    assert rows.agg(F.sum("requests")).first()[0] == decodable.count()
    assert rows.agg(F.min("window_start")).first()[0] >= before
