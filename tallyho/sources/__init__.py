"""Readers and writers: named Parquet tables, text and delimited files, dimension exports."""
