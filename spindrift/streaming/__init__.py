"""Structured Streaming jobs that publish, score and monitor the live feed."""
