"""Batch jobs. Each takes a SparkSession and the input data directory and returns a DataFrame.

Jobs that write output take `out_dir` and can safely be resumed or rerun with the same directory.
The `*_sql` modules contain equivalent DuckDB queries that the tests use as a reference.
"""
