"""Sinks: Parquet tables with atomic commits, quarantines for rejected rows, and plain files."""
