"""Batch jobs for the lake: ingestion, cleaning, analysis, export and maintenance."""
