"""Tests for the built-in jobs and the CLI."""
