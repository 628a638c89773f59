"""The fact tables of the star schema."""
