"""Readers and writers: Parquet tables, landed CSV lines, CSV export folders, stores."""
