"""Analytics for the access logs of an HLS video service, built on PySpark.

The library turns raw JSON request messages into typed, classified and located
request records, rolls them into 10-second metrics per title, token, account,
IP address, organization, status and country, and answers dashboard questions
(audience, plays, watch time, top lists, credential sharing) over the stored
metrics.  Every step is a DataFrame transformation, so the same code serves batch
backfills and Structured Streaming jobs.

Subpackages:

* ``functions`` - column expressions (markers, request class, strict numbers, time buckets).
* ``sources``   - readers and writers for topics, tables and the metric store.
* ``operators`` - DataFrame -> DataFrame building blocks (enrich, decode, metrics, reports).
* ``streaming`` - Structured Streaming jobs with exactly-once file output.
* ``plans``     - named jobs and reports wired to a folder of tables.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
