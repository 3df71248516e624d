"""Incremental (Structured Streaming) versions of the link and annotation jobs."""
