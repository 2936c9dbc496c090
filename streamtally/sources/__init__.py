"""Readers and writers: message topics, plain tables and the metric store."""

from streamtally.sources.tables import read_table, TABLE_SCHEMAS
from streamtally.sources.topics import read_raw, read_enriched, exact_glob
from streamtally.sources.metric_store import (
    read_metric, read_metric_store, scan_metric_range, write_metrics_batch,
)
from streamtally.sources.workspace import work_dir, new_run_dir

__all__ = [
    "read_table", "TABLE_SCHEMAS", "read_raw", "read_enriched",
    "exact_glob", "read_metric", "read_metric_store", "scan_metric_range", "write_metrics_batch",
    "work_dir", "new_run_dir",
]
