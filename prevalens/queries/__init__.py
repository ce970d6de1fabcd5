"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write files also accept ``output_dir``. If omitted, output goes to a shared scratch
directory that exists for the lifetime of the application.

Where a query can be expressed in plain SQL, an adjacent ``..._SQL`` constant holds the DuckDB
equivalent, using views named after the tables. The tests compare the two results.
"""
