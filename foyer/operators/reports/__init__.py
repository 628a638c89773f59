"""Recurring business reports built from the dimensions, facts and marts."""
