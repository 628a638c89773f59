"""The dimensions of the star schema."""
