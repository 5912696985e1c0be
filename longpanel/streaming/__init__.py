"""Incremental ingestion of record lines with Structured Streaming."""
