"""Readers and writers for tables, CSV files and raw file deliveries."""
