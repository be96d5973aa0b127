"""Preparing text corpora for language-model training: deduplication, scoring,
mixing, packing and token files over a table of documents.

Nothing else in the library imports this package."""
