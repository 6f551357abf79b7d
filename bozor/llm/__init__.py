"""Preparation of text corpora: language, duplicates, quality, leaks, personal data, mixing and sharding."""
