"""Readers and writers for CSV, Parquet tables, keyed tables, the experiment log and demo data."""
