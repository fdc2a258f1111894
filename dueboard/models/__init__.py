"""Models trained on the ticket archive."""
