"""Enrichment and decoding agree with a row-by-row Python statement of the rules on whole tables."""

from __future__ import annotations

import collections

import duckdb
import pytest

from streamtally.operators.codec import decode_enriched
from streamtally.sources.tables import read_table

import bruteforce as B
from conftest import norm_value


def _multiset(rows):
    return collections.Counter(tuple(norm_value(v) for v in r) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_row_rules(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    con = duckdb.connect()
    rows = con.sql(f"SELECT ts, value FROM '{tables}/enriched_messages.parquet'").fetchall()
    want = [r for r in (B.decode_row(ts, v) for ts, v in rows) if r is not None]
    log, bad = decode_enriched(read_table(spark, tables, "enriched_messages"))
    assert _multiset(log.collect()) == _multiset(want)
    assert log.count() + bad.count() == len(rows)
