"""Structured Streaming jobs over the uploads folder."""
