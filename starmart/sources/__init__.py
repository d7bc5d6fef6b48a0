"""Readers and writers for extracts, databases, text exports, storage layers and their backups."""
