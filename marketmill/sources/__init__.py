"""Readers and writers: Parquet tables, delimited files and relational databases."""
