"""Structured Streaming jobs that keep metrics and answers current."""
