"""Readers and writers for text files and Parquet tables."""
