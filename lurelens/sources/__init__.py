"""Readers and writers: Parquet tables, uploaded CSV bodies, saved profiles and models."""
