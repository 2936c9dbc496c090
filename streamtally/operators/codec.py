"""The enriched topic's wire format: flat JSON objects of 18 string values.

``encode_enriched`` writes what existing consumers of the topic read; ``decode_enriched``
reads it back into the typed request table.  Serialisation uses ``to_json``, so quotes,
backslashes and control characters in values are escaped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally import schemas as S
from streamtally.functions.columns import STRICT_JSON, number_text, one_json_value, strict_bigint
from streamtally.functions.markers import drop_marker, fill_marker

_PARSED = "_parsed"


def _wire_source(field: str) -> str:
    return "request_class" if field == "index" else field


def encode_enriched(log: DataFrame) -> DataFrame:
    """Typed request records to ``(ts, value)`` messages with every value a marker-filled string."""
    values = [fill_marker(F.col(_wire_source(f)), f).alias(f) for f in S.ENRICHED_WIRE_FIELDS]
    return log.select(F.col("ts"), F.to_json(F.struct(*values)).alias("value"))


def parse_enriched(messages: DataFrame) -> DataFrame:
    """Add the parsed struct and a ``decodable`` flag to enriched messages."""
    parsed = F.from_json(F.col("value"), S.ENRICHED_VALUE_SCHEMA,
                         {"columnNameOfCorruptRecord": S.CORRUPT_COLUMN, **STRICT_JSON})
    p = F.col(_PARSED)
    return (messages.withColumn(_PARSED, parsed)
            .withColumn("decodable", p.isNotNull() & p[S.CORRUPT_COLUMN].isNull() & one_json_value("value")))


def undecodable(parsed: DataFrame) -> DataFrame:
    """Messages that are not one valid JSON object, with position and time."""
    keep = [c for c in ("msg_offset", "topic_partition", "ts", "value") if c in parsed.columns]
    return parsed.where(~F.col("decodable")).select(*keep)


def type_measures(df: DataFrame) -> DataFrame:
    """Byte count and coordinates from text to numbers; unreadable text becomes null.

    A byte count must be an optional minus and digits; coordinates are any decimal number text.
    """
    typed = {"body_bytes_sent": lambda c: strict_bigint(c),
             "latitude": number_text, "longitude": number_text}
    return df.select(*[typed[c](F.col(c)).alias(c) if c in typed else F.col(c) for c in df.columns])


def typed_requests(parsed: DataFrame, columns: tuple[str, ...] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed messages as typed request records; markers become nulls, and so does all of an undecodable message.

    ``columns`` limits the output to the fields a job needs; ``keep`` carries message
    columns such as ``topic_partition`` and ``msg_offset`` through.
    """
    p = F.col(_PARSED)
    out = {"ts": F.col("ts")}
    for field in S.ENRICHED_WIRE_FIELDS:
        if field == "index":
            out["request_class"] = p[field]
        else:
            out[field] = drop_marker(p[field], field)
    wanted = columns or S.ENRICHED_COLUMNS
    return type_measures(parsed.select(*keep, *[out[c].alias(c) for c in wanted]))


def decoded(parsed: DataFrame, columns: tuple[str, ...] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The decodable messages alone, as :func:`typed_requests` gives them."""
    return typed_requests(parsed.where(F.col("decodable")), columns, keep)


def decode_enriched(messages: DataFrame, columns: tuple[str, ...] | None = None,
                    keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Enriched messages to ``(log, undecodable)``; together they hold every input row."""
    parsed = parse_enriched(messages)
    return decoded(parsed, columns, keep), undecodable(parsed)
