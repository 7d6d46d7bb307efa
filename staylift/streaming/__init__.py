"""Structured Streaming jobs.

Each job takes streaming DataFrames and an ``output_path``, which holds both its table and its
checkpoint, and returns the started query. Restarting with the same path resumes from the
checkpoint. No job uses a watermark, so late-arriving rows are never dropped.
"""
