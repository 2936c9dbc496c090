"""Outputs without reference SQL: published messages, time-series points, processing-time counts."""

from __future__ import annotations

import collections
import datetime as dt
import re

from pyspark.sql import functions as F

from streamtally.operators.codec import decode_enriched
from streamtally.operators.points import POINT_NAMES, to_points
from streamtally.plans import jobs
from streamtally.sources.tables import read_table

import bruteforce as B
from conftest import norm_value


def test_published_messages_decode_to_the_enriched_records(spark, data_root):
    tables = f"{data_root}/odd"
    messages = jobs.encode_enriched_messages(spark, tables)
    back, bad = decode_enriched(messages)
    assert bad.count() == 0
    log = jobs.enrich_access_log(spark, tables)
    # A text equal to its field's marker reads back as missing.
    expected = log.select(*[
        F.when(F.col(c) != F.lit(B.MARKERS[c]), F.col(c)).alias(c) if t == "string" and c in B.MARKERS else F.col(c)
        for c, t in log.dtypes])
    count = collections.Counter
    assert count(tuple(map(norm_value, r)) for r in back.collect()) == count(
        tuple(map(norm_value, r)) for r in expected.collect())
    # Every value on the wire is a string, and every key is present.
    sample = messages.select(F.from_json("value", "map<string,string>").alias("m")).where(F.size("m") != 18)
    assert sample.count() == 0


_LINE = re.compile(r"^(?P<m>[^, ]+)(?P<tags>(?:,(?:[^,= \\]|\\.)+=(?:[^,= \\]|\\.)+)*) "
                   r"(?P<fields>(?:(?:[^,= \\]|\\.)+=(?:\"(?:[^\"\\]|\\.)*\"|[-0-9.E]+),)*)count=(?P<count>-?\d+)i (?P<t>-?\d+)$")


def _unescape(text):
    return re.sub(r"\\(.)", r"\1", text)


def _pairs(text, quoted):
    pattern = r'((?:[^,= \\]|\\.)+)="((?:[^"\\]|\\.)*)",' if quoted else r",((?:[^,= \\]|\\.)+)=((?:[^,= \\]|\\.)+)"
    found = {_unescape(k): _unescape(v) for k, v in re.findall(pattern, text)}
    return found | ({k: float(v) for k, v in re.findall(r'(latitude|longitude)=([-0-9.E]+),', text)} if quoted else {})


def test_points_parse_back_to_the_stored_rows(spark, data_root):
    store = read_table(spark, f"{data_root}/odd", "metric_rows")
    lines = [r.line for r in to_points(store).collect()]
    parsed = collections.Counter()
    for line in lines:
        match = _LINE.match(line)
        assert match, line
        fields = _pairs(match.group("fields"), quoted=True)
        parsed[(match.group("m"), int(match.group("t")) // 1000, tuple(sorted(fields.items())),
                int(match.group("count")))] += 1
    want = collections.Counter()
    for r in store.collect():
        names = POINT_NAMES[r.metric]
        fields = {name: r[col]
                  for col, name in names.items() if r[col] is not None}
        measure = r.bytes_sent if r.metric == "ip_byte" else r.requests
        ts = r.window_start.replace(tzinfo=dt.timezone.utc)
        micros = (int(ts.timestamp()) * 1_000_000) + ts.microsecond
        want[(r.metric, micros, tuple(sorted(fields.items())), measure or 0)] += 1
    assert parsed == want


def test_processing_time_counts_cover_every_decodable_row(spark, data_root):
    tables = f"{data_root}/sf0.01"
    counts = jobs.processing_time_class_counts(spark, tables)
    log, _ = decode_enriched(read_table(spark, tables, "enriched_messages"), ("ts", "request_class"))
    by_class = {r.request_class: r.n for r in counts.groupBy("request_class").agg(F.sum("requests").alias("n")).collect()}
    want = {r.request_class: r.n for r in log.groupBy("request_class").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert by_class == want
    widths = counts.select((F.unix_micros("window_end") - F.unix_micros("window_start")).alias("w")).distinct()
    assert [r.w for r in widths.collect()] == [10_000_000]
