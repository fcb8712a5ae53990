"""Structured Streaming jobs: the batch jobs of this package run on arriving data."""
