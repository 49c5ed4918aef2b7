"""Structured Streaming jobs: file streams merged into the table store."""
