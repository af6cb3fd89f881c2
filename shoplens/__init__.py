"""shoplens: e-commerce clickstream analytics on Apache Spark.

The package turns raw shop events into bronze, silver and gold tables, keeps
load-stamped history with as-of reads, reports revenue, funnels, products and
customer tiers, and fits price and revenue models -- all as DataFrame and
Spark SQL jobs.

Layout:

* ``sources``   -- typed table reads, CSV line parsing, a versioned table store
  and the sinks (paths, named tables, CSV export).
* ``functions`` -- column expressions: UTC calendar parts, exact money
  rounding, seeded per-row hashing.
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- runnable jobs ``job(spark, source_root, ...)`` that read the
  source tables, write their outputs and return a DataFrame.
* ``streaming`` -- Structured Streaming versions of the ingest and layer jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
