"""Message topics as DataFrames of ``(ts, value)`` plus their position columns.

A topic is either Kafka (``format="kafka"``, options passed through) or a folder of
Parquet files with the columns of a topic dump.  Kafka's broker timestamp becomes
``ingest_ts``; the message text becomes ``value``.  The request time travels in a message
header; a message without that header takes the broker's time.  The Kafka connector is not part
of every Spark build, so that path is only exercised where it is installed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally import schemas as S

_GLOB_CHARS = set("*?[]{}")


def exact_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    The streaming file source wants a folder or a glob; a glob lets the same call take
    a single file as well as a folder of files.
    """
    path = path.rstrip("/")
    if any(ch in _GLOB_CHARS for ch in path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


REQUEST_TIME = "request_time"


def kafka_records(messages: DataFrame) -> DataFrame:
    """Messages ``(ts, value)`` as Kafka's writer takes them, with the request time as a header."""
    micros = F.unix_micros("ts").cast("string").cast("binary")
    header = F.struct(F.lit(REQUEST_TIME).alias("key"), micros.alias("value"))
    return messages.select("value", F.array(header).alias("headers"))


def request_time(headers: str = "headers"):
    """The request time in a Kafka message's headers; null without a readable one."""
    own = F.get(F.filter(headers, lambda h: h["key"] == F.lit(REQUEST_TIME)), F.lit(0))
    return F.timestamp_micros(own["value"].cast("string").try_cast("bigint"))


def _read(spark: SparkSession, path_or_topic: str, fmt: str, schema, stream: bool,
          options: dict | None) -> DataFrame:
    options = dict(options or {})
    if fmt == "kafka":
        # Split topic partitions into at least one task per core without a shuffle.
        try:
            options.setdefault("minPartitions", str(spark.sparkContext.defaultParallelism))
        except Exception:  # sessions without a SparkContext leave the split to the source
            pass
        options["includeHeaders"] = "true"
        reader = spark.readStream if stream else spark.read
        raw = reader.format("kafka").option("subscribe", path_or_topic).options(**options).load()
        return raw.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").alias("topic_partition"),
            F.col("timestamp").alias("ingest_ts"),
            F.coalesce(request_time(), F.col("timestamp")).alias("ts"),
            F.col("value").cast("string").alias("value"),
        )
    if stream:
        return (spark.readStream.format(fmt).schema(schema).options(**options)
                .load(exact_glob(path_or_topic)))
    return spark.read.format(fmt).schema(schema).options(**options).load(path_or_topic)


def read_raw(spark: SparkSession, path_or_topic: str, fmt: str = "parquet", stream: bool = False,
             options: dict | None = None) -> DataFrame:
    """Raw request messages: ``msg_offset, topic_partition, ingest_ts, ts, value``."""
    return _read(spark, path_or_topic, fmt, S.RAW_MESSAGES_SCHEMA, stream, options)


def read_enriched(spark: SparkSession, path_or_topic: str, fmt: str = "parquet",
                  stream: bool = False, options: dict | None = None) -> DataFrame:
    """Enriched messages: ``msg_offset, topic_partition, ts, value``."""
    return _read(spark, path_or_topic, fmt, S.ENRICHED_MESSAGES_SCHEMA, stream, options).drop("ingest_ts")
