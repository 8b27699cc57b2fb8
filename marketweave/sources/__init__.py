"""Readers and writers for landing directories, Parquet tables and published snapshots."""
