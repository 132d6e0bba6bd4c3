"""Tabwright: validate, clean, encode, train on and monitor tabular data with PySpark.

``functions`` contains column expressions, ``operators`` and ``models`` operate on DataFrames,
``sources`` handles storage I/O, ``plans`` and ``streaming`` contain the path-based batch and streaming jobs,
and ``queries`` provides predefined queries over a directory of census tables.
"""

__version__ = "0.2.0"
