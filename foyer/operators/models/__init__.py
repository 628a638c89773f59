"""Models trained on booking history."""
