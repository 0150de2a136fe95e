"""Structured Streaming jobs over the rating log and readers of their output tables."""
