"""Batch jobs that load the warehouse by reading a source, applying operators and writing tables."""
