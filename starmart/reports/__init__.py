"""Sales and payment analysis. A report's ``source`` is a published mart or the raw tables."""
