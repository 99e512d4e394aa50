"""Sinks: versioned Parquet tables with atomic commits, plain files at explicit paths, and exports."""
