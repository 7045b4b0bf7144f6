"""Structured Streaming jobs that update tables incrementally as warehouse rows arrive as Parquet files.

Each job returns a started ``StreamingQuery`` and stores its table and checkpoint under one ``output`` directory.
Restarting a job with the same directory resumes from the checkpoint. Hospital records can arrive months late
and must still be processed, so no job sets a watermark.
"""
