"""Every report with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from streamtally.plans import jobs, reports, viewing
from streamtally.plans.reference_sql import reference_names, reference_sql

from conftest import duckdb_views, norm_rows

REPORTS = {name: next(getattr(m, name) for m in (reports, jobs, viewing) if hasattr(m, name))
           for name in reference_names() if name != "scan_metric_range"}
REPORTS["scan_metric_range"] = reports.scan_metric_range_report


@pytest.mark.parametrize("name", sorted(REPORTS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    tables = f"{data_root}/{scale}"
    result = REPORTS[name](spark, tables)
    got = norm_rows(result.collect())
    con = duckdb_views(tables)
    expected_rel = con.sql(reference_sql(name))
    assert [c.lower() for c in expected_rel.columns] == result.columns
    want = norm_rows(expected_rel.fetchall())
    assert len(got) == len(want)
    assert got == want
