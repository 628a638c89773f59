"""Shared synthetic test data and assertion helpers."""
