"""Readers: topic records (batch and stream), typed tables and CSV files."""
