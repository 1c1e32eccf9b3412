"""Preparation of text corpora for training language models: deduplication, filters, mixing, encoding, search."""
