"""Models trained on the cleaned listings table."""
