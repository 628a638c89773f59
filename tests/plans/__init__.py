"""Tests for the jobs that write to the warehouse."""
