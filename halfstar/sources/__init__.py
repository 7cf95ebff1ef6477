"""Readers and writers for Parquet tables, text exports, zip archives and job outputs."""
