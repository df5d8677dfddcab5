"""Readers and writers for Parquet exports, raw JSON landing areas, catalog tables and scratch space."""
