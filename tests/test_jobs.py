"""Jobs that write: reruns change nothing, upserts add nothing twice, reports keep their laws."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from streamtally import schemas as S
from streamtally.operators.codec import decode_enriched
from streamtally.operators.points import to_points
from streamtally.plans import jobs, reports
from streamtally.sources.metric_store import read_metric_store, scan_metric_range
from streamtally.sources.tables import read_table
from streamtally.streaming.jobs import run_metric_stream

from conftest import norm_rows


def test_rebuild_rerun_leaves_store_unchanged(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    store = f"{scratch}/store"
    first = norm_rows(jobs.rebuild_metric_store(spark, tables, store).collect())
    second = norm_rows(jobs.rebuild_metric_store(spark, tables, store).collect())
    assert first == second
    assert read_metric_store(spark, store).select("metric", "day").distinct().count() > 11


def test_compaction_is_idempotent_and_keeps_totals(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    compacted = reports.compact_metric_store(spark, tables, f"{scratch}/c1")
    rows = norm_rows(compacted.collect())
    keys = compacted.drop("requests", "bytes_sent")
    assert keys.count() == keys.distinct().count()
    # Compacting the compacted store changes nothing.
    again = read_metric_store(spark, f"{scratch}/c1").drop("day")
    from streamtally.operators.metrics import consolidate
    assert norm_rows(consolidate(again).select(*S.METRIC_COLUMNS).collect()) == rows
    src = read_table(spark, tables, "metric_rows")
    want = src.groupBy("metric").agg(F.sum("requests"), F.sum("bytes_sent")).collect()
    got = compacted.groupBy("metric").agg(F.sum("requests"), F.sum("bytes_sent")).collect()
    assert norm_rows(want) == norm_rows(got)


def test_dedupe_upsert_adds_nothing_twice(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    table = f"{scratch}/dedup"
    messages = read_table(spark, tables, "access_messages")
    jobs.upsert_messages(spark, messages, table)
    first = norm_rows(spark.read.parquet(table).select(*S.RAW_MESSAGES_SCHEMA.fieldNames()).collect())
    jobs.upsert_messages(spark, messages.where("msg_offset % 2 = 0"), table)
    jobs.upsert_messages(spark, messages, table)
    second = norm_rows(spark.read.parquet(table).select(*S.RAW_MESSAGES_SCHEMA.fieldNames()).collect())
    assert first == second
    assert len(first) == messages.select("topic_partition", "msg_offset").distinct().count()


def test_quality_report_law(spark, data_root):
    tables = f"{data_root}/odd"
    report = jobs.enrichment_quality_report(spark, tables)
    bad = report.where(F.col("accepted") + F.col("malformed") + F.col("missing_user_info") + F.col("missing_time")
                       != F.col("messages"))
    assert bad.count() == 0
    assert report.agg(F.sum("messages")).first()[0] == read_table(spark, tables, "access_messages").count()


def test_late_rows_match_a_direct_replay(spark, data_root):
    tables = f"{data_root}/sf0.01"
    late = jobs.late_rows_behind_watermark(spark, tables, "10 minutes")
    got = {(r.topic_partition, r.msg_offset) for r in late.collect()}
    log, _ = decode_enriched(read_table(spark, tables, "enriched_messages"), ("ts",), keep=("msg_offset", "topic_partition"))
    seen = {}
    want = set()
    rows = sorted({(r.topic_partition, r.msg_offset): r.ts for r in log.collect()}.items())
    for (part, offset), ts in rows:
        high = seen.get(part)
        micros = int(ts.timestamp() * 1_000_000)
        end = micros - micros % 10_000_000 + 10_000_000
        if high is not None and end <= high - 600_000_000:
            want.add((part, offset))
        seen[part] = micros if high is None else max(high, micros)
    assert got == want


def test_points_export(spark, data_root):
    store = read_table(spark, f"{data_root}/odd", "metric_rows")
    points = to_points(store)
    assert points.count() == store.count()
    sample = points.where("measurement = 'ip_byte' AND tags['tag_ip'] IS NOT NULL").first()
    assert re.fullmatch(r"ip_byte,tag_ip=\S+ ip=\"[^\"]*\",count=\d+i \d+", sample.line), sample.line
    assert sample.line.endswith(str(int(sample.time.replace(tzinfo=dt.timezone.utc).timestamp()) * 10**9))


def test_range_scan_prunes_day_partitions(spark, data_root, scratch):
    store = f"{scratch}/store"
    jobs.rebuild_metric_store(spark, f"{data_root}/sf0.01", store)
    scan = scan_metric_range(read_metric_store(spark, store), "movie", "2026-03-05", "2026-03-06")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day" in plan.split("PartitionFilters")[1][:300]
    direct = read_metric_store(spark, store).where(
        "metric = 'movie' AND window_start >= '2026-03-05' AND window_start < '2026-03-06'")
    assert norm_rows(scan.collect()) == norm_rows(direct.collect())
    from streamtally.sources import read_metric
    assert norm_rows(read_metric(spark, store, "movie", "2026-03-05", "2026-03-06").collect()) == norm_rows(
        direct.collect())


def test_compact_store_by_day(spark, data_root, scratch):
    from streamtally.sources.metric_store import compact_store

    store = f"{scratch}/store"
    jobs.rebuild_metric_store(spark, f"{data_root}/odd", store)
    compact_store(spark, store, f"{scratch}/compact", days=["2026-03-05"])
    out = read_metric_store(spark, f"{scratch}/compact")
    assert [str(r.day) for r in out.select("day").distinct().collect()] == ["2026-03-05"]
    src = read_metric_store(spark, store).where("day = '2026-03-05'")
    assert out.agg(F.sum("requests")).first()[0] == src.agg(F.sum("requests")).first()[0]


def test_raw_backfill_rerun_leaves_outputs_unchanged(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    run = f"{scratch}/run"

    def outputs():
        store = norm_rows(read_metric_store(spark, f"{run}/store").drop("day").collect())
        log = norm_rows(spark.read.schema(S.OUTCOME_SCHEMA).parquet(f"{run}/enriched").drop("batch").collect())
        return store, log

    jobs.raw_backfill(spark, tables, run)
    first = outputs()
    jobs.raw_backfill(spark, tables, run)
    assert outputs() == first
    rejected = jobs.backfill_rejects(spark, run).count()
    accepted = spark.read.schema(S.OUTCOME_SCHEMA).parquet(f"{run}/enriched").where("outcome = 'accepted'").count()
    assert rejected + accepted == read_table(spark, tables, "access_messages").count()


def test_streams_backfills_and_compaction_share_a_store(spark, data_root, scratch):
    from streamtally.sources.metric_store import compact_store, replace_days

    topic, store = f"{data_root}/sf0.001/enriched_messages.parquet", f"{scratch}/store"
    stream = lambda run: run_metric_stream(spark, topic, store, f"{scratch}/{run}", ["index", "country"])
    per_day = lambda: {(r.metric, r.day): r.n for r in read_metric_store(spark, store).groupBy("metric", "day").agg(
        F.sum("requests").alias("n")).collect()}
    stream("first")
    once = per_day()
    day = min(d for _, d in once)
    backfill = read_metric_store(spark, store).where(F.col("day") == F.lit(day)).where("metric = 'index'")
    replace_days(backfill.drop("day"), store)
    kept = {k: n for k, n in once.items() if k != ("country", day)}
    assert per_day() == kept
    compact_store(spark, store, days=[day])
    compact_store(spark, store)
    assert per_day() == kept
    stream("second")
    assert per_day() == {k: once[k] + kept.get(k, 0) for k in once}


def test_request_time_travels_in_a_header(spark):
    from streamtally.sources.topics import kafka_records, request_time

    messages = spark.sql("SELECT timestamp'2026-03-02 10:00:00.123456' AS ts, '{}' AS value")
    assert kafka_records(messages).select(request_time()).first()[0] == messages.first().ts
    assert spark.sql("SELECT array(struct('other' AS key, binary('x') AS value)) AS headers").select(request_time()).first()[0] is None


def test_rows_of_one_row_group_are_dealt_over_tasks(spark, scratch):
    from streamtally.sources.tables import spread

    settings = {"spark.sql.files.maxPartitionBytes": "16k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    rows = spark.range(0, 40000, 1, 1).select("id", F.sha2(F.col("id").cast("string"), 256).alias("value"))
    rows.write.parquet(f"{scratch}/topic")  # one file with one row group, read in many splits
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        dealt = spread(spark.read.parquet(f"{scratch}/topic"))
        sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 40000 and max(sizes) < 10000
        assert dealt.columns == ["id", "value"]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_metrics_of_a_backfill_read_few_rows_a_task(spark, scratch, monkeypatch):
    from streamtally.plans.jobs import stored_requests
    from streamtally.sources import tables

    monkeypatch.setattr(tables, "ROWS_A_TASK", 500)
    rows = spark.range(0, 20000, 1, 1).select(
        F.when(F.col("id") % 10 == 0, "rejected").otherwise("accepted").alias("outcome"), F.lit("2026-03-02").alias("day"),
        F.timestamp_seconds(F.col("id") + 1_772_400_000).alias("ts"), F.lit("same").alias("token_md5"))
    rows.write.partitionBy("outcome", "day").parquet(f"{scratch}/enriched")  # few bytes, so one split has all rows
    sizes = [r["count"] for r in stored_requests(spark, scratch).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 18000 and max(sizes) < 1000
