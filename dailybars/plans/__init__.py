"""Predefined queries over a historical exchange dataset.

Each query takes a Spark session and the directory of Parquet tables, and returns a DataFrame. Jobs
that write output use a new directory under ``spark.checkpoint.dir``.
"""
