"""Incremental jobs on Structured Streaming with versioned snapshot state."""
