"""Structured Streaming jobs: running totals and payload landing as data arrives."""
