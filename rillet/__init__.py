"""rillet: Spark-native batch and streaming analytics for till exports and water panels.

The package is organised as

* ``functions`` - column expressions (trimming, splitting, number and date parsing,
  rounding, name keys), all built from Spark's JVM functions;
* ``sources`` / ``sinks`` - readers and writers for text, delimited and Parquet data and
  the parsers that turn raw export or CSV lines into typed rows;
* ``operators`` - reusable DataFrame -> DataFrame building blocks (filters, grouped
  summaries, ordering and top-k, exact and approximate quantiles, series helpers,
  data-quality checks, distributed running totals);
* ``plans`` - the analyses and end-to-end jobs, each a function of a SparkSession and
  the folder holding the input tables;
* ``streaming`` - incremental and streaming ingestion with restartable progress.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
