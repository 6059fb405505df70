"""Structured Streaming jobs that keep sketches current with exactly-once state."""
