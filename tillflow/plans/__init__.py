"""Ready-to-run queries that each take a Spark session and the input data directory.

A plan combines sources, operators and sinks and returns a flat schema with monetary values as
doubles. Plans that write output use a new directory under `spark.checkpoint.dir` and return the
data read back from it. Each plan's `*_SQL` constant is the equivalent DuckDB query, which the
tests use as a reference.
"""
