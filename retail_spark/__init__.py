"""Retail data preparation and reporting on Apache Spark.

The library turns three retail workflows into Spark jobs:

* listings: profile and clean a scraped product-listing file (gap fills,
  forward fill, first-copy deduplication, discount bands, CSV in and out);
* order lines: load a flat order-line export with real dates, report on it,
  audit it, and ingest it as a stream;
* shop: a four-table shop database fed by insert batches, with its rules
  (keys, uniqueness, references, value checks, lengths, defaults) checked as
  set-based jobs, and the shop's reports and joins.

Every operator takes and returns DataFrames and is built from Spark's built-in
expressions, so Catalyst can push filters and prune columns down to the scan.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
