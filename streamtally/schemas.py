"""Schemas of the topics, the enriched request table and the metric store."""

from pyspark.sql import types as T

# Top-level string fields of a raw request message, in the order the enriched
# record lists them.
RAW_TOP_FIELDS = (
    "up_route", "movie_id", "movie_name", "request", "movie_segment", "host", "https",
    "body_bytes_sent", "city", "country", "organization", "token_md5",
)
# Fields nested under the raw message's ``user_info`` object.
USER_INFO_FIELDS = ("status", "user_guid", "user_ip")

CORRUPT_COLUMN = "_corrupt_record"

USER_INFO_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in USER_INFO_FIELDS])

# Parse schema of a raw message.  Every leaf is read as text: a JSON number keeps its
# JSON text.  ``user_info`` must be an object; any other JSON type marks the record
# corrupt, which is how malformed messages are told apart.
RAW_VALUE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in RAW_TOP_FIELDS]
    + [T.StructField("user_info", USER_INFO_SCHEMA), T.StructField(CORRUPT_COLUMN, T.StringType())]
)

# Keys of an enriched message, in the order the enriched topic's writer emits them.
ENRICHED_WIRE_FIELDS = (
    "up_route", "movie_id", "movie_name", "request", "index", "movie_segment", "user_guid",
    "user_ip", "host", "https", "status", "body_bytes_sent", "city", "country", "latitude",
    "longitude", "organization", "token_md5",
)

ENRICHED_VALUE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in ENRICHED_WIRE_FIELDS]
    + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)

# The typed enriched request record: ``index`` is renamed ``request_class``, bytes and
# coordinates are numbers, and missing values are real nulls.
ENRICHED_COLUMNS = (
    "ts", "up_route", "movie_id", "movie_name", "request", "request_class", "movie_segment",
    "user_guid", "user_ip", "host", "https", "status", "body_bytes_sent", "city", "country",
    "latitude", "longitude", "organization", "token_md5",
)
_NUMERIC = {"body_bytes_sent": T.LongType(), "latitude": T.DoubleType(), "longitude": T.DoubleType(),
            "ts": T.TimestampType()}
ENRICHED_SCHEMA = T.StructType(
    [T.StructField(c, _NUMERIC.get(c, T.StringType())) for c in ENRICHED_COLUMNS]
)

RAW_MESSAGES_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

ENRICHED_MESSAGES_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Messages of the enriched topic as the enrichment stream writes them to a folder.
MESSAGES_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
    T.StructField("batch", T.StringType()),
])

COUNTRY_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# Key columns of the metric store, in store order.  A column that is not a key of a
# row's metric is null in that row.
METRIC_KEY_COLUMNS = (
    "country", "latitude", "longitude", "token_md5", "request_class", "status", "user_guid",
    "user_ip", "movie_name", "up_route", "organization",
)
METRIC_COLUMNS = ("metric", "window_start", "window_end") + METRIC_KEY_COLUMNS + ("requests", "bytes_sent")
_METRIC_TYPES = {"window_start": T.TimestampType(), "window_end": T.TimestampType(),
                 "latitude": T.DoubleType(), "longitude": T.DoubleType(),
                 "requests": T.LongType(), "bytes_sent": T.LongType()}
METRIC_SCHEMA = T.StructType(
    [T.StructField(c, _METRIC_TYPES.get(c, T.StringType())) for c in METRIC_COLUMNS]
)

# One micro-batch of the enrichment stream or one batch backfill, accepted and rejected
# rows together, as written partitioned by outcome and day.
OUTCOME_SCHEMA = T.StructType(
    [T.StructField("msg_offset", T.LongType()), T.StructField("topic_partition", T.IntegerType()),
     T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())]
    + [f for f in ENRICHED_SCHEMA.fields]
    + [T.StructField("outcome", T.StringType()), T.StructField("day", T.DateType()),
       T.StructField("batch", T.IntegerType())]
)

# The metric store as written: rows plus the day (and, for streams, batch) partitions.
STORED_METRIC_SCHEMA = T.StructType(
    list(METRIC_SCHEMA.fields) + [T.StructField("day", T.DateType()), T.StructField("batch", T.StringType())]
)
