"""Readers and writers for raw tables, CSV and JSON files, scratch space and saved outputs."""
