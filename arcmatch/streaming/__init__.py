"""Structured Streaming jobs over search events and hotel changes.

Each job is a `StreamJob` that owns an output directory and resumes from it. The functions taking
``(spark, data_dir)`` replay historical tables through a job and return its stored result.
"""
