"""Structured Streaming jobs that keep annual means and answers current."""
