"""Tests for the scalar functions."""
