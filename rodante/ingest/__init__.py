"""Ingest delivered files and code-list sheets into tables."""
