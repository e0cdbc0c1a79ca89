"""quarry: batch and streaming analytics jobs written on Spark's DataFrame, SQL and
Structured Streaming APIs.

Layout:

* ``quarry.sources``   readers and writers (files, catalog tables, message frames)
* ``quarry.functions`` column-level building blocks (tokens, times, parsing, UDFs)
* ``quarry.operators`` ``DataFrame -> DataFrame`` operators (relational, joins,
  aggregates, windows)
* ``quarry.streaming`` streaming sources, sinks and stateful operators
* ``quarry.plans``     the named jobs, each a function of ``(spark, data_dir)``
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
