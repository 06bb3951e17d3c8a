"""Data sources: Parquet tables, vendor exports and text files, vendor downloads and settings files."""
