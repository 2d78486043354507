"""Structured Streaming jobs that incrementally update stored tables.

No watermarks are used, because arbitrarily late rows must still be counted. Job state is therefore
kept in Parquet tables, and each micro-batch is applied to each table exactly once.
"""
