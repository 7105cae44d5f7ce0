"""Readers for source tables, raw files, gzip archives and message topics."""
