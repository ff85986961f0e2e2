"""nestcurate: turn nested JSON weather documents into typed, partitioned tables with Spark.

The library is a set of plain DataFrame-to-DataFrame functions, usable with
``DataFrame.transform``:

* ``functions``  column expressions (lenient casts, local-time parsing, keys, URLs)
* ``operators``  nested-data reshaping, mapping, schema discovery, dedupe, series
* ``sources``    raw landing, raw scans, partitioned curated storage, catalog, fetch
* ``weather``    the weather-document preset: declared schema, mapping, flatteners
* ``plans``      end-to-end jobs and the named queries over the landed tables
* ``streaming``  Structured Streaming jobs over landed rows and fetch answers
"""

__all__ = ["functions", "operators", "sources", "weather", "plans", "streaming"]
