"""Readers for Parquet tables, CSV exports, submitted files and workbooks."""
