"""Days, hours and windows are UTC whatever the session time zone."""

from __future__ import annotations

from streamtally.plans import jobs, reports

from conftest import norm_rows


def test_reports_do_not_depend_on_session_time_zone(spark, data_root):
    tables = f"{data_root}/odd"
    runs = {}
    for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            runs[zone] = [
                norm_rows(reports.top_movies_by_plays(spark, tables).collect()),
                norm_rows(reports.watch_seconds_series(spark, tables).selectExpr("unix_micros(bucket)", "watch_seconds").collect()),
                norm_rows(reports.hourly_class_series(spark, tables).selectExpr("unix_micros(hour)", "request_class", "requests").collect()),
                norm_rows(reports.total_plays(spark, tables).collect()),
                norm_rows(jobs.rebuild_metric_store(spark, tables).where("metric = 'index'")
                          .selectExpr("unix_micros(window_start)", "request_class", "requests").collect()),
            ]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert runs["UTC"] == runs["America/Los_Angeles"] == runs["Asia/Kolkata"]
