"""Operators for preparing large text corpora: search, filtering, deduplication, mixing, tokenizing."""
