"""Streaming jobs: the same results as the batch jobs, kept current as rows arrive."""
