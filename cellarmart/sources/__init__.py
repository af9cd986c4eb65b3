"""Readers and writers: Parquet, JSON, CSV, JDBC and catalog databases."""
