"""Readers for text, CSV, XML and Parquet inputs, and writers for tables, reports and versioned results."""
