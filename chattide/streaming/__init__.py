"""Structured Streaming jobs.

Each `start_...` function takes a stream and a folder for its tables and checkpoint, and returns the
running query. The query processes the backlog and stops, or waits for new input if `follow` is set.
A companion function taking `(spark, data_dir)` runs the job over landed tables and returns the
result. When called again with the same `output_dir`, it resumes from its checkpoint.
"""
