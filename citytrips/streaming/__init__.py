"""Structured Streaming jobs, sharing the batch jobs' ``(spark, data_dir, lake_dir)`` signature.

Each run processes the files that have arrived since the last run on the same ``lake_dir`` and
returns the output stored so far. None of the jobs uses a watermark: trips arrive days late and have
event times that are off by years, so any watermark would drop legitimate rows.
"""
