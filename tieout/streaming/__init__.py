"""Structured Streaming jobs that keep summaries, reports and alerts up to date.

Each ``start_*`` function takes streaming DataFrames and a folder for its tables and checkpoints.
Restarting with the same folder resumes the job without losing or double-counting input. No job
uses a watermark, because an export may restate any month, however old. The ``stream_*`` functions
replay the stored tables through those jobs and return the final table.
"""
