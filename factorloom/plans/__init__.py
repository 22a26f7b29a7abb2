"""Ready-to-run jobs over a data directory.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take an
output path, which defaults to a new directory under ``spark.checkpoint.dir``. Where a job can be
expressed in SQL, the sibling ``*_sql`` module provides the equivalent DuckDB query.
"""
