"""Models trained on sales and payments. A ``source`` is a published mart or raw tables."""

from datetime import date

# By default, models are trained on data before this date and evaluated on the following year.
CUTOFF = date(2025, 1, 1)
