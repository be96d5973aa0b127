"""Readers and writers: Parquet tables, delimited text, fixed-width reports."""
