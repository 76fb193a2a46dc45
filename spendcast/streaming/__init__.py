"""Structured Streaming maintenance of the fact table."""
