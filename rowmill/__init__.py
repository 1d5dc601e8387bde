"""rowmill: batch and streaming jobs over line-oriented text and log tables on Spark.

The library turns raw text lines (traffic records, web access lines, order and
product lines, prose corpora) into typed, validated and aggregated DataFrames.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst prunes columns, pushes filters into the scan and plans
partial aggregation before every shuffle.

Packages:

* ``rowmill.functions``  column expressions shared by all parsers (field split,
  strict integers, prefix buckets).
* ``rowmill.sources``    readers and writers: line tables, text folders, small
  files, recursive file listings, tab-separated and routed outputs.
* ``rowmill.operators``  parsing, cleaning, routing, aggregation, joins, global
  ordering, sketches and graph components.
* ``rowmill.plans``      the named queries and jobs, each a function of
  ``(spark, table_dir)``.
* ``rowmill.streaming``  the same work as Structured Streaming queries with
  checkpointed, exactly-once sinks.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
