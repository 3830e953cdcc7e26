"""Predefined queries over a data directory containing one ``<table>.parquet`` per table.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also take
``out_dir``, which defaults to a new directory under the session's ``spark.checkpoint.dir``.
The ``*_sql`` modules provide equivalent DuckDB SQL to validate the results independently.
"""
