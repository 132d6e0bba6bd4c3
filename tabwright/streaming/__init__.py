"""Structured Streaming jobs that process Parquet files as they arrive in a directory.

Each ``start_*`` function returns a running query that writes its results and checkpoint under an output
directory. Restarting with the same directory resumes the query with exactly-once semantics. None of the
jobs uses a watermark, because late data must never be dropped.
"""
