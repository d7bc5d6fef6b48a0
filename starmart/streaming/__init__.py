"""Structured Streaming jobs that incrementally update stored tables from incoming files.

Each job takes its input streams and a ``Sink``, and returns the started query. When restarted with
the same sink, it resumes where it stopped.
"""
