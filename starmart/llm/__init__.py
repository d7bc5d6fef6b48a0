"""Text preprocessing for language-model training: filtering, deduplication, mixing and tokenising.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. They select the
required columns first, so extra input columns never collide with internal ones.
"""
