"""Scans and sinks: landed tables, staged CSV batches and the feature table."""
