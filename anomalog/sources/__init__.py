"""Readers and writers: log tables, upload folders, CSV sinks and saved models."""
