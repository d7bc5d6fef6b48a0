"""Column expressions for text, numbers, money and dates, using only Spark built-ins (no UDFs)."""
