"""Data quality jobs: profiling, referential integrity checks, anomaly and duplicate detection."""
