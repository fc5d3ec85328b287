"""Structured Streaming versions of the cleaning jobs and reports."""
