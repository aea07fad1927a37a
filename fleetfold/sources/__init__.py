"""Readers: Parquet tables, text trees, workbooks, CSV and record files."""
