"""Readers and writers at the edges of the jobs: tables, topics, pages, feeds, the index."""
