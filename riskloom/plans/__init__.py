"""Spark jobs. Each takes a SparkSession and a directory of source tables and returns a DataFrame.

Jobs that write output also take ``output_dir``. The ``.sql`` file next to a job is an independent
DuckDB reference implementation; the tests compare the two results.
"""
