"""Batch jobs.

Each job takes a SparkSession and a ``data_dir`` containing the input tables, and returns a DataFrame. Jobs
that write output also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Jobs never modify ``data_dir``. To update a warehouse in place, call the functions that take a ``Warehouse``.
"""
