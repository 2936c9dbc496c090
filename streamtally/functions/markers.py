"""Missing-value markers of the enriched topic.

The topic writes every value as a string and spells a missing value with a marker
that depends on the field.  Inside the library a missing value is a SQL null; these
helpers convert at the topic boundary in both directions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marker written for a missing value, per wire field of the enriched topic.
ENRICHED_MARKERS = {
    "up_route": "NULL", "movie_id": "NULL", "movie_name": "NULL", "request": "NULL",
    "index": "NULL", "movie_segment": "null", "user_guid": "null", "user_ip": "NULL",
    "host": "NULL", "https": "NULL", "status": "NULL", "body_bytes_sent": "null",
    "city": "NULL", "country": "null", "latitude": "EMPTY", "longitude": "EMPTY",
    "organization": "NULL", "token_md5": "NULL",
}


def marker_for(field: str) -> str:
    return ENRICHED_MARKERS[field]


def drop_marker(c: Column, field: str) -> Column:
    """Null where the wire text equals the field's marker exactly, else the text."""
    return F.when(c != F.lit(marker_for(field)), c)


def fill_marker(c: Column, field: str) -> Column:
    """The field's marker where the value is missing, else the value as text."""
    return F.coalesce(c.cast("string"), F.lit(marker_for(field)))


def with_markers(df: DataFrame) -> DataFrame:
    """Replace nulls by markers in every wire field present in ``df`` (values become text)."""
    cols = []
    for name in df.columns:
        if name in ENRICHED_MARKERS:
            cols.append(fill_marker(F.col(name), name).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def without_markers(df: DataFrame) -> DataFrame:
    """Turn markers back into nulls in every wire field present in ``df``.

    The request class (``index``) is never written missing, so it is kept as given.
    """
    cols = []
    for name in df.columns:
        if name in ENRICHED_MARKERS and name != "index":
            cols.append(drop_marker(F.col(name), name).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)
