"""ledgerline: incremental e-commerce reporting on Apache Spark.

The package turns raw CRM extracts, landed ad-analytics responses and landed
telephony responses into reporting tables: per-order sales facts, daily ad
cost and order attribution, a deduplicated calls table, and day, month and
year rollups.  Every job is a DataFrame plan; loading, restating and
refreshing are table-level operations, so one run covers any backlog.

Subpackages:

* ``sources``   -- declared-schema readers for the input tables, the HTTP
  data sources that land API bodies, and the versioned target tables.
* ``functions`` -- column expressions shared by the jobs (rounding, phone
  and name keys, UTC calendar helpers, JSON decoding).
* ``operators`` -- the DataFrame -> DataFrame building blocks and reports.
* ``plans``     -- end-to-end jobs: sync, restate, upsert, backfill, and the
  report entry points that take ``(spark, folder)``.
* ``streaming`` -- Structured Streaming versions of the ingestion jobs.
"""

__all__ = ["config", "schemas"]
