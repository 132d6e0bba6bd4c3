"""Readers and writers for Parquet tables, versioned outputs, keyed tables, raw lines and JSON reports."""
