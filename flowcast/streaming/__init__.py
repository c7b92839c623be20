"""Structured Streaming jobs.

Each job reads its input as a stream, updates tables under ``output_dir`` and returns their contents
once the stream ends. When restarted with the same ``output_dir``, it resumes where it stopped.
"""
