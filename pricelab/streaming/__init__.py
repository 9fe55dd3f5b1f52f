"""Structured Streaming jobs that keep the clean price table and run states current."""
