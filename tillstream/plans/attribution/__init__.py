"""Marketing channel attribution and performance reports."""
