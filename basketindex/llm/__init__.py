"""Preparing text corpora for language-model training: deduplication, cleaning, formatting and encoding."""
