"""Preparing text corpora for language-model training: deduplication, packing, privacy, archives."""
