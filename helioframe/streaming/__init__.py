"""Structured Streaming forms of the jobs (see ``streaming.jobs``)."""
