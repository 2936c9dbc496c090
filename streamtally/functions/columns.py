"""Time buckets, key tests and strict number parsing as built-in column expressions.

Time arithmetic works on microseconds since the Unix epoch, so buckets are aligned to
the epoch and do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_MICROS = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000,
    "hour": 3_600_000_000, "day": 86_400_000_000, "week": 7 * 86_400_000_000,
}
_SHORT_UNITS = {"us": "microsecond", "ms": "millisecond", "s": "second", "sec": "second",
                "m": "minute", "min": "minute", "h": "hour", "d": "day", "w": "week"}

DAY_MICROS = _UNIT_MICROS["day"]
HOUR_MICROS = _UNIT_MICROS["hour"]


def interval_micros(interval) -> int:
    """Length of an interval in microseconds.

    Accepts a ``datetime.timedelta``, a number of seconds, or text such as
    ``"10 seconds"``, ``"1 hour"``, ``"7 minutes"`` or ``"1h"``.
    """
    if isinstance(interval, dt.timedelta):
        micros = (interval.days * 86_400 + interval.seconds) * 1_000_000 + interval.microseconds
    elif isinstance(interval, (int, float)):
        micros = int(round(interval * 1_000_000))
    else:
        text = str(interval).strip().lower()
        match = re.fullmatch(r"(\d+(?:\.\d+)?)\s*([a-z]+)", text)
        if not match:
            raise ValueError(f"cannot read interval {interval!r}")
        unit = match.group(2)
        unit = _SHORT_UNITS.get(unit, unit.rstrip("s"))
        if unit not in _UNIT_MICROS:
            raise ValueError(f"unknown unit in interval {interval!r}")
        micros = int(round(float(match.group(1)) * _UNIT_MICROS[unit]))
    if micros <= 0:
        raise ValueError(f"interval must be positive: {interval!r}")
    return micros


def floor_time(ts: Column | str, interval) -> Column:
    """Start of the epoch-aligned bucket of width ``interval`` holding ``ts``."""
    width = interval_micros(interval)
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_hour(ts: Column | str) -> Column:
    """``ts`` truncated to its UTC hour."""
    return floor_time(ts, HOUR_MICROS / 1_000_000)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    days = (micros - F.pmod(micros, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)
    return F.date_from_unix_date(days.cast("int"))


def known(c: Column | str) -> Column:
    """True for a key that is present: not null and not exactly the text ``null``.

    The comparison is exact, so ``NULL`` or `` null`` are ordinary values.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != F.lit("null"))


def named(c: Column | str) -> Column:
    """True for a key that names someone or something: :func:`known` and not empty."""
    c = F.col(c) if isinstance(c, str) else c
    return known(c) & (c != F.lit(""))


# JSON as the standard has it: double quotes only, no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def one_json_value(text: Column | str) -> Column:
    """Whether the text is one JSON value with nothing after it, which ``from_json`` doesn't check.

    A text with a tail must fail as the one element of an array, or as the one member of an
    object: a tail that starts with ``]`` closes the array early, but not the object.
    """
    element = F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))
    text = F.col(text) if isinstance(text, str) else text
    member = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1
    return element & F.when(text.contains("]"), F.coalesce(member, F.lit(False))).otherwise(F.lit(True))


def number_text(c: Column | str) -> Column:
    """The number that a decimal text spells; other text, such as ``41d`` or ``NaN``, is null."""
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), text.try_cast("double"))


def strict_bigint(c: Column | str) -> Column:
    """The bigint spelled by an optional minus sign and ASCII digits, else null.

    Plain casts trim blanks and accept ``+`` or fractions; byte counts must not.
    Values outside the bigint range give null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("bigint"))


def epoch_micros(value) -> int:
    """Microseconds since the epoch of a datetime, date or ISO text (naive values are UTC)."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(value, dt.date):
        return epoch_micros(dt.datetime(value.year, value.month, value.day))
    return epoch_micros(dt.datetime.fromisoformat(str(value).replace("Z", "+00:00")))


def to_timestamp_utc(value) -> Column:
    """A timestamp literal read as UTC, whatever the session time zone."""
    if isinstance(value, Column):
        return value
    return F.timestamp_micros(F.lit(epoch_micros(value)))
