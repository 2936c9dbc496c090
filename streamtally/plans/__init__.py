"""Named jobs and reports over a folder of tables.

Every function here takes ``(spark, tables_dir)`` - a folder holding
``access_messages``, ``enriched_messages``, ``metric_rows`` and ``country_centroids``
as Parquet - and returns a DataFrame.  Jobs write their outputs under the session's
work folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from streamtally.plans import jobs, reports

__all__ = ["jobs", "reports"]
