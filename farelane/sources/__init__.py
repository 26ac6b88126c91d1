"""Readers for external sources: monthly trip files, lookup CSV files and JSON profiles."""
