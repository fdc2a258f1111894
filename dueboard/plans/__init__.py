"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Queries that wrap a job write its output to a new directory under ``spark.checkpoint.dir`` and read
the result back. To keep a job's output, call it from ``dueboard.jobs`` or ``dueboard.streaming``
with your own output path, or use the CLI.

``sql/NAME.sql`` is a query's reference implementation in plain DuckDB SQL, written for clarity
rather than scale. The tests compare the results of the two.
"""
