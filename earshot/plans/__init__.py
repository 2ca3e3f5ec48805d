"""Batch jobs.

Every job is called as ``job(spark, data, **options)`` and returns a DataFrame. ``data`` is a
directory of ``<table>.parquet`` inputs or a mapping from table name to path. Jobs that write output
take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
