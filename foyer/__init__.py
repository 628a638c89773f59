"""Booking and pass-subscription analytics on Spark: builds a star schema and data marts from landed CSV files."""
