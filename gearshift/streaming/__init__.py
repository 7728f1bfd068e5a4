"""Structured Streaming jobs: incremental cleaning, store merge and cell counts."""
