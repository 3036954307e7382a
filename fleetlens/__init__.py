"""Fleet operations analytics on Spark.

The library turns the raw material of fleet watch jobs (probe results, watcher
and auth logs, status dumps, flag files, database session snapshots, process
and socket listings, restart attempts) into decision and alert tables, for a
whole fleet and its whole history at once, in batch and with Structured
Streaming.

Layout:

* ``sources``   – table readers with explicit schemas, log/text readers,
  JDBC, partitioned sinks and keyed merges.
* ``functions`` – column expressions (log line parsing, policy rules).
* ``operators`` – DataFrame-in / DataFrame-out building blocks (as-of joins,
  bucketed running counts, probe rounds, status parsing, ...).
* ``plans``     – the composed jobs; each ``<job>(spark, base_dir)`` reads the
  fleet tables under ``base_dir`` and returns its result DataFrame.
* ``streaming`` – the continuous forms of the jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
