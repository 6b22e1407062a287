"""Structured Streaming jobs: hourly counts and tier feeds from a live post stream."""
