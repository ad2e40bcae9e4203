"""Built-in jobs.

Each job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that write
output also accept an ``out`` directory, which defaults to a new directory in shared storage.
Each ``*_sql`` module holds the DuckDB reference queries used to test the corresponding jobs.
"""
