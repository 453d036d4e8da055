"""Restartable incremental loads as Structured Streaming queries over landed files."""
