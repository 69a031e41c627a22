"""Structured Streaming jobs and the batch folders they store their results in."""
