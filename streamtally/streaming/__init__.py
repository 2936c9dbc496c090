"""Structured Streaming jobs: enrichment, metric aggregation and late-row monitoring."""

from streamtally.streaming.jobs import (
    run_decode_stream, run_enrich_stream, run_metric_stream, run_watermarked_metric_stream, run_processing_time_counts, MetricStreamResult,
)
from streamtally.streaming.late import rows_behind_watermark

__all__ = ["run_decode_stream", "run_enrich_stream", "run_watermarked_metric_stream", "run_metric_stream", "run_processing_time_counts",
           "MetricStreamResult", "rows_behind_watermark"]
