"""Structured Streaming helpers: file streams and exactly-once micro-batch sinks."""
