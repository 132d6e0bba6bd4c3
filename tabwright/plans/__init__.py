"""Batch jobs: one module per stage from raw ingestion to the quality gate, and the workflow that chains them."""
