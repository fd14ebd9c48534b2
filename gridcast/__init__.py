"""gridcast: Spark-native ingest, quality audits, features, forecasts and reports
for many hourly electricity load series and their weather stations.

Layout:
  sources/    readers for stored tables and parsers for landed feed documents
  functions/  column expressions (calendar, flags, bands, rounding) and ordered-window helpers
  operators/  DataFrame -> DataFrame transforms (cleaning, staging, facts, features, reports)
  plans/      runnable jobs: (spark, root, **params) -> DataFrame, one per query
  streaming/  Structured Streaming ingest and live feeds
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
