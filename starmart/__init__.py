"""A sales and payments star schema on PySpark: staging, cleaning, loading, checks and reports."""

__version__ = "0.1.0"
