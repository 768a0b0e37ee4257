"""Batch jobs, organized by domain.

A job is a function that takes a SparkSession and its input locations. It reads the inputs, applies
operators, writes any persistent output under `store_root`, and returns its result as a DataFrame. A
`.sql` file next to a job is its DuckDB reference query, which the tests compare the job against.
"""
