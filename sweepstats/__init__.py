"""Spark jobs that analyse message-broker load tests.

The package turns load-test specifications into plan tables, raw producer and
consumer logs into typed per-job results, aggregates them per configuration,
finds where each throughput series saturates, compares cluster sizes and rolls
up broker metrics to detect burst-credit depletion.

Layout:

* ``sources``   -- readers with declared schemas, scans and sinks
* ``functions`` -- Column-level building blocks (patterns, name codecs, maps)
* ``operators`` -- DataFrame -> DataFrame jobs
* ``plans``     -- ready-made queries of ``(spark, table_root)``
* ``streaming`` -- Structured Streaming forms of ingest and rollups
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
