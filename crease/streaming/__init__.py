"""Structured Streaming jobs over the live delivery feed and arriving match files."""
