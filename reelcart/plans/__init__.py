"""Predefined jobs that run the library's analyses on the tables in a data directory.

Every job is a function ``job(spark, data_dir)`` that returns its result. Jobs that write reports,
tables, images or models also take an ``output_dir``; if it is omitted, they write to a temporary
directory that lasts for the lifetime of the Spark application.

The ``*_sql`` modules hold equivalent DuckDB queries, which the tests use as a reference.
"""
