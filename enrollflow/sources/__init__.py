"""Readers and writers: parquet fact tables, CSV and workbook logs, the fact store."""
