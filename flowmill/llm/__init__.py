"""Preparing text for language-model training: scoring, archives, cleaning, deduplication and mixing."""
