"""Structured Streaming jobs over the rating feed, with exactly-once semantics across restarts."""
