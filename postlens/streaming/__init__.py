"""Structured Streaming jobs: the same row transforms as the batch jobs, run continuously."""
