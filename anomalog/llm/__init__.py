"""Operators that turn a raw web-text corpus into training data for language models."""
