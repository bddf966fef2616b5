"""Structured Streaming jobs that process new Parquet files as they arrive in a directory.

Trips can arrive months late and timestamps can be off by years, so a watermark would either drop
valid trips or never close a window. Most jobs therefore keep their state in partitioned tables
instead of the state store: each micro-batch reads and rewrites only the affected partitions.
"""
