"""Readers and writers: raw inputs, JSON and CSV files, Parquet datasets and keyed layouts."""
