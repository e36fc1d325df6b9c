"""Structured Streaming jobs that keep the warehouse and its monitoring tables up to date."""
