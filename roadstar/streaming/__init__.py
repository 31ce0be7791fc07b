"""Structured Streaming jobs over landing accident files."""
