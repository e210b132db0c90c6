"""Structured Streaming versions of the incremental flight, job and report jobs."""
