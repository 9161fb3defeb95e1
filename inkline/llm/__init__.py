"""Preparing text corpora for language-model training: filters, scans, deduplication and encoding."""
