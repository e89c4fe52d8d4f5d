"""Batch jobs.

Each job is a function that takes ``(spark, data_dir)`` and returns a DataFrame, where ``data_dir``
is the directory of input tables. Jobs that write data also accept ``output``, the root of a dataset
store, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
