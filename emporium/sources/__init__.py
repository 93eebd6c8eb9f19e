"""Readers and writers: raw tables, CSV files, catalog tables."""
