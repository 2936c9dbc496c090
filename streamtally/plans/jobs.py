"""Named jobs: enrichment, topic decoding, metric aggregation, backfills and upkeep.

A streaming job reads its topic as a stream, so the same code runs continuously
against Kafka or, as here, over a folder of topic files with ``availableNow``.  Each
job has its own checkpoint and its own output: no two jobs share a writer.  The
functions below run a job once over a folder of tables and return what it wrote.
Start any of them by name with ``python -m streamtally.plans <job> <tables_dir>``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally import schemas as S
from streamtally.functions.columns import utc_day
from streamtally.operators.codec import decode_enriched
from streamtally.operators.dashboards import top_movies_by_plays
from streamtally.operators.enrich import enrich_outcomes
from streamtally.operators.metrics import METRIC_INPUT_COLUMNS, METRICS, compute_metrics, consolidate
from streamtally.operators.quality import (
    arrival_delay_profile as _arrival_delay_profile, dedupe_messages, enrichment_quality_report as _quality,
    merge_new_messages, offset_block, touched_blocks, unknown_country_codes as _unknown_codes,
)
from streamtally.sources.metric_store import read_metric_store, replace_days
from streamtally.sources.tables import deal_by_count, read_output, read_table, read_topic_table, table_path
from streamtally.sources.workspace import new_run_dir
from streamtally.streaming.jobs import (
    enriched_records, enrichment_rejects, published_messages, run_decode_stream, run_enrich_stream, run_metric_stream,
    run_processing_time_counts,
)
from streamtally.streaming.host_load import read_host_load, run_host_load_stream
from streamtally.streaming.late import rows_behind_watermark


@dataclass(frozen=True)
class MetricJob:
    """A streaming metric job: the metrics it stores and the columns of its result."""

    metrics: tuple[str, ...]
    columns: tuple[str, ...]


# The streaming metric jobs: which metrics each computes from one read of the topic.
METRIC_JOBS = {
    "combined_metrics_job": MetricJob(
        ("country", "user", "index", "user_ip", "ip_byte", "movie", "ovod"),
        ("metric", "window_start", "window_end", "country", "latitude", "longitude", "token_md5",
         "request_class", "user_ip", "movie_name", "up_route", "requests", "bytes_sent")),
    "country_metrics_job": MetricJob(
        ("country",),
        ("metric", "window_start", "window_end", "country", "token_md5", "latitude", "longitude", "requests")),
    "ip_metrics_job": MetricJob(
        ("user_ip", "ip_byte"), ("metric", "window_start", "window_end", "user_ip", "requests", "bytes_sent")),
    "class_metrics_job": MetricJob(
        ("index",), ("metric", "window_start", "window_end", "request_class", "requests")),
    "movie_metrics_job": MetricJob(
        ("movie", "ovod"),
        ("metric", "window_start", "window_end", "movie_name", "request_class", "up_route", "token_md5",
         "requests")),
    "organization_metrics_job": MetricJob(
        ("organization",), ("metric", "window_start", "window_end", "organization", "requests")),
    "token_metrics_job": MetricJob(
        ("token",), ("metric", "window_start", "window_end", "token_md5", "user_ip", "requests")),
    "user_status_metrics_job": MetricJob(
        ("user", "status"),
        ("metric", "window_start", "window_end", "token_md5", "request_class", "status", "requests")),
    "account_metrics_job": MetricJob(
        ("user_guid",), ("metric", "window_start", "window_end", "user_guid", "token_md5", "user_ip", "requests")),
}


def _stored_result(spark: SparkSession, store: str, columns) -> DataFrame:
    """The store's rows summed per metric, window and key, in the job's columns."""
    rows = read_metric_store(spark, store)
    return consolidate(rows.select(*columns))


def run_metric_job(spark: SparkSession, name: str, tables_dir: str, run_dir: str | None = None,
                   max_files_per_trigger: int | None = None, timeout: float | None = None,
                   quarantine: bool = False) -> DataFrame:
    """Run the streaming metric job ``name`` over the folder's enriched topic until it is drained.

    Undecodable messages are skipped; the decoding job (``load_enriched_topic``) keeps the
    one quarantine of the topic.  ``quarantine=True`` makes this job keep its own as well.
    """
    job = METRIC_JOBS[name]
    run_dir = run_dir or new_run_dir(spark, name)
    run_metric_stream(spark, table_path(tables_dir, "enriched_messages"), f"{run_dir}/store",
                      f"{run_dir}/checkpoint", job.metrics,
                      quarantine=f"{run_dir}/quarantine" if quarantine else None,
                      max_files_per_trigger=max_files_per_trigger, timeout=timeout)
    return _stored_result(spark, f"{run_dir}/store", job.columns)


def start_job(spark: SparkSession, name: str, topic: str, work_dir: str, countries: DataFrame | None = None,
              fmt: str = "parquet", options: dict | None = None, every: str | None = None, store: str | None = None,
              checkpoint: str | None = None, publish: dict | None = None, wait: bool = True):
    """Start a continuous job by name; it goes on where its last run stopped.

    The names are those of the metric jobs, ``enrich_access_log`` (which needs ``countries``) and
    ``live_host_load``.  What a job writes lies in ``store`` and its progress in ``checkpoint``, by
    default in ``<work_dir>/<name>``.  ``every`` (such as ``10 seconds``) runs the job until it is
    stopped; without it the job ends when the topic is drained.  ``publish`` has the options of
    the Kafka topic to which enrichment sends its messages too.  The started job is returned, with
    ``wait=False`` at once.
    """
    own = f"{work_dir.rstrip('/')}/{name}"
    checkpoint = checkpoint or f"{own}/checkpoint"
    how = {"fmt": fmt, "options": options, "trigger": {"processingTime": every} if every else None, "wait": wait}
    if name == "enrich_access_log":
        return run_enrich_stream(spark, topic, countries, store or f"{own}/out", checkpoint, publish=publish, **how)
    if publish:
        raise ValueError(f"{name} publishes no messages")
    if name == "live_host_load":
        return run_host_load_stream(spark, topic, store or f"{own}/store", checkpoint, **how)
    return run_metric_stream(spark, topic, store or f"{own}/store", checkpoint, METRIC_JOBS[name].metrics, **how).query


def live_metrics_chain(spark: SparkSession, tables_dir: str, work_dir: str | None = None, options: dict | None = None) -> DataFrame:
    """Raw topic to enriched topic to metric store: two jobs, the second reading what the first publishes.

    Windows follow the request time, which the published messages carry.  With a ``work_dir`` both
    jobs go on from where they stopped there.
    """
    work_dir = work_dir or new_run_dir(spark, "live_metrics_chain")
    start_job(spark, "enrich_access_log", table_path(tables_dir, "access_messages"), work_dir, _countries(spark, tables_dir), options=options)
    start_job(spark, "combined_metrics_job", published_messages(f"{work_dir}/enrich_access_log/out"), work_dir, options=options)
    return _stored_result(spark, f"{work_dir}/combined_metrics_job/store", METRIC_JOBS["combined_metrics_job"].columns)


def live_host_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per 10-second window and delivery host, each message counted once."""
    work_dir = new_run_dir(spark, "live_host_load")
    start_job(spark, "live_host_load", table_path(tables_dir, "access_messages"), work_dir)
    return read_host_load(spark, f"{work_dir}/live_host_load/store")


def _metric_job(name):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return run_metric_job(spark, name, tables_dir)
    run.__name__ = name
    run.__doc__ = f"Run the streaming job that stores {', '.join(METRIC_JOBS[name].metrics)}; return its sums."
    return run


combined_metrics_job = _metric_job("combined_metrics_job")
country_metrics_job = _metric_job("country_metrics_job")
ip_metrics_job = _metric_job("ip_metrics_job")
class_metrics_job = _metric_job("class_metrics_job")
movie_metrics_job = _metric_job("movie_metrics_job")
organization_metrics_job = _metric_job("organization_metrics_job")
token_metrics_job = _metric_job("token_metrics_job")
user_status_metrics_job = _metric_job("user_status_metrics_job")
account_metrics_job = _metric_job("account_metrics_job")


def _countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "country_centroids")


def run_enrichment(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                   max_files_per_trigger: int | None = None, timeout: float | None = None) -> str:
    """Run the streaming enrichment over the folder's raw topic; return its output folder."""
    run_dir = run_dir or new_run_dir(spark, "enrich_access_log")
    run_enrich_stream(spark, table_path(tables_dir, "access_messages"), _countries(spark, tables_dir),
                      f"{run_dir}/out", f"{run_dir}/checkpoint", max_files_per_trigger=max_files_per_trigger,
                      timeout=timeout)
    return f"{run_dir}/out"


_DECODED_SCHEMA = T.StructType(
    [f for f in S.ENRICHED_MESSAGES_SCHEMA.fields if f.name != "ts"] + list(S.ENRICHED_SCHEMA.fields)
    + [T.StructField("decodable", T.BooleanType()), T.StructField("day", T.DateType()), T.StructField("batch", T.IntegerType())])


def enrich_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed enriched requests written by the streaming enrichment."""
    return enriched_records(spark, run_enrichment(spark, tables_dir))


def enrich_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the streaming enrichment quarantined, with the reason."""
    return enrichment_rejects(spark, run_enrichment(spark, tables_dir))


def encode_enriched_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat JSON messages the streaming enrichment published to the enriched topic folder."""
    out = run_enrichment(spark, tables_dir)
    return read_output(spark, f"{out}/messages", S.MESSAGES_SCHEMA).select("ts", "value")


def run_decoding(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                 max_files_per_trigger: int | None = None, timeout: float | None = None) -> str:
    """Run the streaming decoder over the folder's enriched topic; return its output folder."""
    run_dir = run_dir or new_run_dir(spark, "load_enriched_topic")
    run_decode_stream(spark, table_path(tables_dir, "enriched_messages"), f"{run_dir}/out",
                      f"{run_dir}/checkpoint", max_files_per_trigger=max_files_per_trigger, timeout=timeout)
    return f"{run_dir}/out"


def load_enriched_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request table decoded from the enriched topic by the streaming decoder."""
    out = run_decoding(spark, tables_dir)
    return read_output(spark, f"{out}/records", _DECODED_SCHEMA).where("decodable").select(*S.ENRICHED_COLUMNS)


def enriched_undecodable_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched-topic messages that are not one valid JSON object."""
    out = run_decoding(spark, tables_dir)
    return read_output(spark, f"{out}/records", _DECODED_SCHEMA).where("NOT decodable").select(
        "msg_offset", "topic_partition", "ts", "value")


def rebuild_metric_store(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Batch backfill of all eleven metrics from the enriched topic into a store.

    Every day present in the input is replaced for all metrics, also for those without
    rows on it, and other days stay.  So a rerun leaves the store as it was.
    """
    store = store or f"{new_run_dir(spark, 'rebuild_metric_store')}/store"
    log, _ = decode_enriched(deal_by_count(read_table(spark, tables_dir, "enriched_messages")))
    replace_days(compute_metrics(log, METRICS), store, [m.name for m in METRICS])
    return read_metric_store(spark, store).select(*S.METRIC_COLUMNS)


def stored_requests(spark: SparkSession, run_dir: str) -> DataFrame:
    """The accepted requests of a raw backfill with what metrics need, dealt into tasks of bounded length."""
    stored = read_output(spark, f"{run_dir}/enriched", S.OUTCOME_SCHEMA).where(F.col("outcome") == F.lit("accepted"))
    return deal_by_count(stored.select(*METRIC_INPUT_COLUMNS))


def raw_backfill(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> str:
    """Batch run from raw messages: enriched table, rejects, then all eleven metrics.

    The JSON text is parsed once: accepted and rejected rows are written together,
    partitioned by outcome (and accepted rows by UTC day), under ``<run_dir>/enriched``.
    The metrics are computed from the written table, which cuts the lineage and keeps
    JSON parsing out of the aggregation's plan.  Every output is replaced as a whole or
    by partition, so a rerun leaves them unchanged.
    """
    run_dir = run_dir or new_run_dir(spark, "raw_log_metrics_backfill")
    outcomes = enrich_outcomes(read_topic_table(spark, tables_dir, "access_messages"), _countries(spark, tables_dir))
    (outcomes.withColumn("day", utc_day("ts")).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("outcome", "day").parquet(f"{run_dir}/enriched"))
    replace_days(compute_metrics(stored_requests(spark, run_dir), METRICS), f"{run_dir}/store")
    return run_dir


def backfill_rejects(spark: SparkSession, run_dir: str) -> DataFrame:
    """Quarantined messages of a raw backfill, with the reason."""
    return (read_output(spark, f"{run_dir}/enriched", S.OUTCOME_SCHEMA).where(F.col("outcome") == F.lit("rejected"))
            .select("msg_offset", "topic_partition", "ts", "value", "reason"))


def raw_log_metrics_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eleven metrics computed end to end from raw messages, as stored."""
    run_dir = raw_backfill(spark, tables_dir)
    return read_metric_store(spark, f"{run_dir}/store").select(*S.METRIC_COLUMNS)


def raw_top_movies_by_plays(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top (day, title) pairs by playlist fetches, through enrichment and the metric store."""
    run_dir = raw_backfill(spark, tables_dir)
    return top_movies_by_plays(read_metric_store(spark, f"{run_dir}/store"), k=k)


def enrichment_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily accepted and rejected counts, unknown countries and unreadable byte counts."""
    return _quality(read_topic_table(spark, tables_dir, "access_messages"), _countries(spark, tables_dir))


def unknown_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country texts without a centroid among accepted requests."""
    return _unknown_codes(read_topic_table(spark, tables_dir, "access_messages"), _countries(spark, tables_dir))


def arrival_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly arrival counts, late arrivals and worst delay of the raw topic."""
    return _arrival_delay_profile(read_topic_table(spark, tables_dir, "access_messages"))


_DEDUPED_SCHEMA = T.StructType(list(S.RAW_MESSAGES_SCHEMA.fields) + [T.StructField("offset_block", T.LongType())])


def upsert_messages(spark: SparkSession, incoming: DataFrame, table: str) -> None:
    """Merge raw messages into a table deduplicated by (topic_partition, msg_offset).

    The table is partitioned by topic partition and offset block.  A merge appends only
    positions not yet present, so merging the same rows again adds nothing.  It reads only
    the blocks between the lowest and highest new offset of each topic partition.
    """
    block = offset_block("msg_offset")
    keys = ("topic_partition", "offset_block", "msg_offset")
    fresh = dedupe_messages(incoming.select(*S.RAW_MESSAGES_SCHEMA.fieldNames(), block), keys)
    try:
        existing = spark.read.schema(_DEDUPED_SCHEMA).parquet(table)
    except AnalysisException as err:  # a first merge creates the table
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    else:
        fresh = merge_new_messages(existing.where(touched_blocks(incoming.select("topic_partition", block))), fresh, keys)
    (fresh.hint("rebalance", "topic_partition", "offset_block").write.mode("append")
          .partitionBy("topic_partition", "offset_block").parquet(table))


def dedupe_raw_messages(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The raw topic with one row per topic position, merged into a deduplicated table."""
    table = table or f"{new_run_dir(spark, 'dedupe_raw_messages')}/messages"
    upsert_messages(spark, read_topic_table(spark, tables_dir, "access_messages"), table)
    return read_output(spark, table, _DEDUPED_SCHEMA).select(*S.RAW_MESSAGES_SCHEMA.fieldNames())


def late_rows_behind_watermark(spark: SparkSession, tables_dir: str, lateness: str = "10 minutes") -> DataFrame:
    """Enriched rows that a stream with this lateness would find behind its watermark."""
    log, _ = decode_enriched(read_topic_table(spark, tables_dir, "enriched_messages"),
                             keep=("msg_offset", "topic_partition"))
    return rows_behind_watermark(log, lateness)


def processing_time_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts per 10-second window of arrival time, from a streaming run over the topic."""
    run_dir = new_run_dir(spark, "processing_time_class_counts")
    run_processing_time_counts(spark, table_path(tables_dir, "enriched_messages"), f"{run_dir}/store",
                               f"{run_dir}/checkpoint")
    return _stored_result(spark, f"{run_dir}/store", ("window_start", "window_end", "request_class", "requests"))


# Jobs that can be started by name.
JOBS = {
    **{name: globals()[name] for name in METRIC_JOBS},
    "enrich_access_log": enrich_access_log,
    "live_host_load": live_host_load,
    "live_metrics_chain": live_metrics_chain,
    "load_enriched_topic": load_enriched_topic,
    "rebuild_metric_store": rebuild_metric_store,
    "raw_log_metrics_backfill": raw_log_metrics_backfill,
    "dedupe_raw_messages": dedupe_raw_messages,
    "processing_time_class_counts": processing_time_class_counts,
}
