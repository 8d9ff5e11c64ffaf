"""Incremental refresh of the ticket table from the change feed with Structured Streaming."""
