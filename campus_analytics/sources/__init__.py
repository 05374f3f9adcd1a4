"""Readers for the raw record tables and the uploaded CSV files, and table sinks."""
