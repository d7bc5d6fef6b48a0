"""Reusable DataFrame transformations. They do not publish any output."""
