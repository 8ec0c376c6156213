"""Incremental processing of landing runs with versioned state and Structured Streaming."""
