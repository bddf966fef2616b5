"""Readers and writers: Parquet, CSV, raw text files, committed tables and SQL databases."""
