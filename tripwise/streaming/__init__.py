"""Structured Streaming jobs: landing upsert and running city-month totals."""
