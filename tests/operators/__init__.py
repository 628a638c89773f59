"""Unit tests for the transformations, using small DataFrames."""
