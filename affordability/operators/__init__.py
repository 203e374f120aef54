"""Reusable DataFrame stages: annual series, panel years, period changes."""
