"""Readers: the shop's event tables, text and CSV files, and message topics."""
