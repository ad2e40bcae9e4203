"""Structured Streaming jobs that incrementally update reports, features and scores."""
