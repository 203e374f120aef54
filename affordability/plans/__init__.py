"""The analyses: panels, the five questions, follow-ups, checks and runs."""
