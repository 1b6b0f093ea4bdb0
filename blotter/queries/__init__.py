"""Predefined queries over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The tables are described in ``blotter.queries.tables``. Queries that write output use a new directory
under ``spark.checkpoint.dir`` and return the data read back from it. To choose the output location or
change a setting, call the underlying operator or job directly.
"""
