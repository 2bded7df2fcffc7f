"""Structured Streaming jobs that incrementally update stored tables.

Each job processes all available files from its input table and the Parquet files in ``landing_dir``, then returns
its output table. Rerun it with the same ``output_dir`` to ingest new files from either source or to recover from
a crash. Watermarks are not used because late data must never be dropped.
"""
