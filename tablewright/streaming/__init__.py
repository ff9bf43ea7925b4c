"""Structured Streaming jobs over the service call log and landing text files."""
