"""Readers and writers for Parquet tables, CSV, workbooks, the inbox, batch folders and run logs."""
