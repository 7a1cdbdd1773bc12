"""Structured Streaming jobs.

Every `start_*` function takes locations, returns the running query, and resumes from its
checkpoint. See `tillwatch.sources.topics` for source locations and `Intake`.
"""
