"""Physical plans have the shape the design relies on."""

from __future__ import annotations

from streamtally.operators import dashboards as D
from streamtally.operators.codec import decode_enriched
from streamtally.operators.metrics import compute_metrics
from streamtally.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metrics_use_one_shuffle_with_partial_aggregation(spark, data_root):
    log, _ = decode_enriched(read_table(spark, f"{data_root}/sf0.01", "enriched_messages"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(compute_metrics(log))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan
    assert not any(n in plan for n in PYTHON_NODES)


def test_rankings_take_top_k_without_a_full_sort(spark, data_root):
    store = read_table(spark, f"{data_root}/sf0.01", "metric_rows")
    plan = _plan(D.top_movies_by_plays(store))
    assert "TakeOrderedAndProject" in plan
    pushed = plan.split("PushedFilters: ")[1].split("]")[0]
    assert "EqualTo(metric,movie)" in pushed and "EqualTo(request_class,INDEX)" in pushed


def test_reports_read_only_the_columns_they_use(spark, data_root):
    store = read_table(spark, f"{data_root}/sf0.01", "metric_rows")
    plan = _plan(D.requests_by_status(store))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "status" in schema and "requests" in schema and "movie_name" not in schema


def test_unknown_countries_parse_each_message_once(spark, data_root):
    from streamtally.plans.jobs import unknown_country_codes

    plan = unknown_country_codes(spark, f"{data_root}/sf0.01")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_sessions_shuffle_the_log_once(spark, data_root):
    """Requests move once, dealt by token, title and time; after that only parts of sessions do."""
    from streamtally.plans.viewing import session_watch_time

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(session_watch_time(spark, f"{data_root}/sf0.01"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 2
    assert not any(n in plan for n in PYTHON_NODES)
