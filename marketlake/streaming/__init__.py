"""Structured Streaming jobs: the quote table, the trade table and the serving documents."""
