"""Predefined queries over a directory of census tables.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame; ``data_dir`` holds the tables as
``<name>.parquet``. A query that runs a job writes to a new output directory under ``spark.checkpoint.dir``. To
choose the directory, call the job in ``plans`` or ``streaming`` directly.

A constant ending in ``_SQL`` is the DuckDB reference implementation of the query above it. The tests compare the two.
"""
