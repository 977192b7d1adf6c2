"""Readers and writers for CSV uploads and extracts, Parquet inputs and stored tables."""
