"""Batch jobs and reports.

Each job takes a SparkSession and the source table directory, and returns a DataFrame. Jobs that write data also take an
``output`` directory, which defaults to a new one under the session's shared directory. The ``*_SQL`` constants are
equivalent DuckDB reference queries, which the tests use to validate the jobs' results.
"""
