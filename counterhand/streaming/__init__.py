"""Structured Streaming jobs that run the batch operators on every micro-batch."""
