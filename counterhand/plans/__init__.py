"""Predefined jobs that run on a folder of input tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist output also take
an ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.

The ``sql`` folder contains equivalent DuckDB queries, which the tests use as a reference.
"""
