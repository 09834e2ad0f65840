"""Readers and parsers of the stored tables."""
