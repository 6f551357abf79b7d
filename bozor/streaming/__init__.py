"""Incremental processing of payment drop files with Structured Streaming."""
