"""Named queries and jobs. Each query is a function of ``(spark, table_dir)``
that reads the line tables stored in ``table_dir`` and returns a DataFrame
without running it; each job also writes its outputs."""
