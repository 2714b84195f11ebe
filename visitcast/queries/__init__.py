"""Predefined jobs and reports that run against a data directory.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
