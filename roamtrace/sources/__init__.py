"""Readers for stored tables, log stores, saved responses and CSV files."""
