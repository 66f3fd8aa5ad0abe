"""Data quality checks for all delivered text file formats."""
