"""Structured Streaming jobs over landing event files."""
