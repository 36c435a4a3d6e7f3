"""Spark jobs that turn raw plant, field and trip extracts into model-ready tables and reports.

Subpackages:

- ``sources``: reading extracts under declared schemas, text ingestion, zone writers,
  the session catalog and JDBC.
- ``functions``: column expressions shared by several jobs (name cleaning, id prefixes,
  multi-format time parsing, NaN handling).
- ``operators``: DataFrame-to-DataFrame building blocks (reshaping, lifespan and yield
  aggregates, profiling and cleansing, incremental merge and change feeds, trip reports).
- ``plans``: the end-to-end jobs that read a directory of extracts and write certified
  tables, reports and audit rows.
- ``streaming``: the incremental estimate flow driven by Structured Streaming.
"""

__version__ = "0.1.0"
