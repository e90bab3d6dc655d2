"""Restartable Structured Streaming jobs.

Each job is a ``StreamJob`` subclass that can run continuously or on a schedule. The ``*_stream`` functions run a job
over all data in a source directory and return its output. The ``*_SQL`` constants are the equivalent DuckDB reference
queries, which the tests use to verify the jobs.
"""
