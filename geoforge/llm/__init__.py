"""Preparing text corpora for language-model training: filters, near-duplicates, scans and mixing."""
