"""strata: raw trip deliveries to trustworthy analytics tables, on Spark.

The library turns delivered CSV files into layered Parquet tables:

* ``sources``   read CSV deliveries (permissive, strict, by header), keep file
                lineage, capture malformed records, read and write Parquet layers.
* ``functions`` column expressions: exact and truncating number casts,
                timestamp parsing, event dates, durations, half-up rounding.
* ``operators`` DataFrame transformations: typing, declarative quality rules,
                quarantine splits, daily and per-segment reports, variant checks.
* ``plans``     the end-to-end jobs (staged and single-run) and one function per
                published report, each taking a Spark session and a table folder.
* ``streaming`` Structured Streaming versions of ingest, split and summaries.

Every operator is a composition of Spark's built-in expressions, so the same
code runs on a laptop and on a cluster; nothing collects rows to the driver.
"""

__version__ = "0.1.0"
