"""Data sources for raw records, event history and users."""
