"""tablewright: turn raw landed tables into analysis-ready ones with Spark.

The library is a set of plain functions:

* ``tablewright.functions`` -- ``Column -> Column`` scalar expressions (text,
  dates, exact rounding, nested values), all JVM-side built-ins.
* ``tablewright.operators`` -- ``DataFrame -> DataFrame`` operators (cleaning,
  joins, aggregates, skew-safe windows, profiles) composed with
  ``DataFrame.transform``.
* ``tablewright.sources`` -- readers and writers (CSV, Parquet, JSON, API
  payloads, catalog and JDBC tables) and output audits.
* ``tablewright.streaming`` -- Structured Streaming jobs over arriving log and
  order files: deduplication, per-minute counts, merges into target tables.
* ``tablewright.plans`` -- running a set of named outputs, scratch folders and
  physical-plan checks.
* ``tablewright.jobs`` -- the domain jobs (web logs, shop sales windows, HR,
  e-commerce, retail, supplements, audiobooks, bank campaign, countries,
  smartphones, energy) built from the pieces above.

No function creates a Spark session, mutates its input or collects data to the
driver beyond a bounded number of rows.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans", "jobs"]
