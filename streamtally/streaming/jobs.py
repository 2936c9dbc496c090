"""Streaming jobs with exactly-once file output.

The metric jobs count every request in the window of its own time, however late it
arrives.  A watermark would have to drop rows behind it, so instead each micro-batch
is aggregated on its own (``foreachBatch``) and its partial sums are appended to the
store; readers sum the rows of a window and key.  Each batch writes under
``batch=<id>`` with dynamic partition overwrite, so a batch replayed after a restart
from the checkpoint replaces its own output: nothing is lost or counted twice.  No
state is kept between batches, so the state never grows with the key space.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.columns import utc_day
from streamtally.operators.codec import decode_enriched, decoded, encode_enriched, parse_enriched, typed_requests, undecodable
from streamtally.operators.enrich import checked_dimension, enrich_outcomes
from streamtally.operators.metrics import METRIC_INPUT_COLUMNS, compute_metrics, metric
from streamtally.sources.metric_store import write_metrics_batch
from streamtally import schemas as S
from streamtally.sources.tables import read_output, spread
from streamtally.sources.topics import kafka_records, read_enriched, read_raw


def stream_name(batch: DataFrame) -> str:
    """A short name of the stream that runs this micro-batch.

    It comes from the stream's id, which its checkpoint keeps: a restart has the same name, and a
    stream that starts anew, even with a checkpoint in the same place, has another.
    """
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId").replace("-", "")[:12]


def _write_batch(df: DataFrame, path: str, batch_id: int | str, partition_by=()) -> None:
    """Append ``df`` as the output of one micro-batch; a replay overwrites the same batch."""
    out = df.withColumn("batch", F.lit(batch_id))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch", *partition_by).parquet(path))


def _trigger(trigger: dict | None) -> dict:
    return trigger or {"availableNow": True}


def finish(query, wait: bool, timeout: float | None):
    """The started stream, after it has ended if ``wait`` is set."""
    if wait:
        if timeout is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout):
            query.stop()
            raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout} s")
        if query.exception() is not None:
            raise query.exception()
    return query


def run_enrich_stream(spark: SparkSession, source: str, countries: DataFrame, out_dir: str, checkpoint: str,
                      fmt: str = "parquet", options: dict | None = None, trigger: dict | None = None,
                      max_files_per_trigger: int | None = None, wait: bool = True,
                      timeout: float | None = None, publish: dict | None = None):
    """Enrich the raw topic continuously.

    Writes two folders under ``out_dir``.  ``records`` holds every message once,
    partitioned by ``outcome``: ``outcome=accepted`` is the typed enriched table (by UTC
    day) and ``outcome=rejected`` the quarantine with its reasons.  ``messages`` holds
    the flat JSON messages of the enriched topic, with their request time.  Other streams
    may read it as their topic (:func:`published_messages`): a batch appears there as a whole, and once it has it is never
    replaced, so a restart shows them no message twice.  Each batch parses its JSON once.  The
    country dimension is checked for size and unique codes once, when the job starts,
    and broadcast to every batch.

    ``publish`` (Kafka writer options, including ``topic``) also sends the messages to a
    Kafka topic.  Kafka takes them at least once: a batch replayed after a failure is
    sent again, while the folders above are replaced exactly.
    """
    opts = dict(options or {})
    if max_files_per_trigger and fmt != "kafka":
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    raw = read_raw(spark, source, fmt, stream=True, options=opts)
    checked = checked_dimension(countries)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        outcomes = enrich_outcomes(spread(batch), countries, checked)
        records = f"{out_dir}/records"
        _write_batch(outcomes.withColumn("day", utc_day("ts")), records, batch_id, ("outcome", "day"))
        # The messages come from what was just written, so the batch is neither parsed again nor cached.
        written = read_output(spark, f"{records}/batch={batch_id}", S.OUTCOME_SCHEMA, base=records)
        messages = encode_enriched(written.where(F.col("outcome") == F.lit("accepted")))
        name = f"{stream_name(batch)}-{batch_id}"
        if read_output(spark, f"{out_dir}/messages/batch={name}", S.MESSAGES_SCHEMA, base=f"{out_dir}/messages").isEmpty():
            _write_batch(messages, f"{out_dir}/messages", name)
        if publish:
            kafka_records(messages).write.format("kafka").options(**publish).save()

    query = (raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch)
             .trigger(**_trigger(trigger)).start())
    return finish(query, wait, timeout)


def published_messages(out_dir: str) -> str:
    """The topic for jobs that read what :func:`run_enrich_stream` publishes to ``out_dir``: one folder per batch."""
    return f"{out_dir}/messages/batch=*"


def _outcome(spark: SparkSession, folder: str, outcome: str) -> DataFrame:
    return read_output(spark, folder, S.OUTCOME_SCHEMA).where(F.col("outcome") == F.lit(outcome))


def enriched_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed enriched table written by :func:`run_enrich_stream`."""
    return _outcome(spark, f"{out_dir}/records", "accepted").select(*S.ENRICHED_COLUMNS)


def enrichment_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine written by :func:`run_enrich_stream`: position, time, text and reason."""
    return (_outcome(spark, f"{out_dir}/records", "rejected")
            .select("msg_offset", "topic_partition", "ts", "value", "reason"))


@dataclass
class MetricStreamResult:
    query: object
    store: str
    quarantine: str


def run_metric_stream(spark: SparkSession, source: str, store: str, checkpoint: str, metrics,
                      quarantine: str | None = None, fmt: str = "parquet", options: dict | None = None,
                      trigger: dict | None = None, max_files_per_trigger: int | None = None,
                      width: str = "10 seconds", clock: str = "event", wait: bool = True,
                      timeout: float | None = None) -> MetricStreamResult:
    """Aggregate the enriched topic into the chosen metrics, all from one read.

    Each micro-batch decodes only the fields the metrics need, computes every metric
    with one shuffle, and appends the partial sums to ``store`` (partitioned by metric,
    day and batch).  Undecodable messages go to ``quarantine`` when it is given.

    ``clock="event"`` windows requests by their own time; ``clock="processing"`` by the
    time their micro-batch runs, a live view that a replay does not reproduce.
    """
    if clock not in ("event", "processing"):
        raise ValueError(f"clock must be 'event' or 'processing', not {clock!r}")
    chosen = tuple(metric(m) if isinstance(m, str) else m for m in metrics)
    needed = {"ts", "body_bytes_sent", "latitude"} | {k for m in chosen for k in m.keys}
    columns = tuple(c for c in METRIC_INPUT_COLUMNS if c in needed)
    opts = dict(options or {})
    if max_files_per_trigger and fmt != "kafka":
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    messages = read_enriched(spark, source, fmt, stream=True, options=opts)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_enriched(spread(batch))
        log = decoded(parsed, columns)
        if clock == "processing":
            log = log.withColumn("ts", F.current_timestamp())
        write_metrics_batch(compute_metrics(log, chosen, width), store, f"{stream_name(batch)}-{batch_id}")
        if quarantine:  # reads the batch again rather than caching it
            _write_batch(undecodable(parsed), quarantine, batch_id)

    query = (messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch)
             .trigger(**_trigger(trigger)).start())
    finish(query, wait, timeout)
    return MetricStreamResult(query, store, quarantine or "")


def run_processing_time_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                               width: str = "10 seconds", fmt: str = "parquet", options: dict | None = None,
                               trigger: dict | None = None, max_files_per_trigger: int | None = None,
                               wait: bool = True, timeout: float | None = None) -> MetricStreamResult:
    """Requests per class and window of arrival wall-clock time, for live monitoring.

    The class metric with ``clock="processing"``: every row of a micro-batch is stamped
    with the time the batch runs, which is how a processing-time window sees it.
    """
    return run_metric_stream(spark, source, out, checkpoint, ["index"], fmt=fmt, options=options,
                             trigger=trigger, max_files_per_trigger=max_files_per_trigger, width=width,
                             clock="processing", wait=wait, timeout=timeout)


def run_decode_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str, fmt: str = "parquet",
                      options: dict | None = None, trigger: dict | None = None,
                      max_files_per_trigger: int | None = None, wait: bool = True,
                      timeout: float | None = None):
    """Decode the enriched topic continuously into ``records`` under ``out_dir``.

    The table holds every message once, partitioned by batch, ``decodable`` and UTC day:
    typed request records, and undecodable messages with their text and position.
    """
    opts = dict(options or {})
    if max_files_per_trigger and fmt != "kafka":
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    messages = read_enriched(spark, source, fmt, stream=True, options=opts)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_enriched(spread(batch))
        parsed = parsed.withColumn("value", F.when(~F.col("decodable"), F.col("value")))
        rows = typed_requests(parsed, keep=("msg_offset", "topic_partition", "value", "decodable"))
        _write_batch(rows.withColumn("day", utc_day("ts")), f"{out_dir}/records", batch_id, ("decodable", "day"))

    query = (messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch)
             .trigger(**_trigger(trigger)).start())
    return finish(query, wait, timeout)


def run_watermarked_metric_stream(spark: SparkSession, source: str, out: str, checkpoint: str, metrics,
                                  lateness: str = "10 minutes", width: str = "10 seconds", fmt: str = "parquet",
                                  options: dict | None = None, trigger: dict | None = None,
                                  max_files_per_trigger: int | None = None, wait: bool = True,
                                  timeout: float | None = None):
    """Metrics emitted once per window when the watermark closes it (append mode).

    This keeps per-window state until ``lateness`` after the newest request time and
    drops rows that arrive later.  Its watermark covers the whole stream, while
    :func:`streamtally.streaming.late.rows_behind_watermark` keeps one per topic partition,
    so that report estimates such rows and doesn't list exactly these.  Spark's file sink commits each batch exactly once.
    """
    chosen = tuple(metric(m) if isinstance(m, str) else m for m in metrics)
    needed = {"ts", "body_bytes_sent", "latitude"} | {k for m in chosen for k in m.keys}
    columns = tuple(c for c in METRIC_INPUT_COLUMNS if c in needed)
    opts = dict(options or {})
    if max_files_per_trigger and fmt != "kafka":
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    messages = read_enriched(spark, source, fmt, stream=True, options=opts)
    log, _ = decode_enriched(messages, columns)
    sums = compute_metrics(log, chosen, width, lateness=lateness)
    query = (sums.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
             .trigger(**_trigger(trigger)).start(out))
    return finish(query, wait, timeout)
