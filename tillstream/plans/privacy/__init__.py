"""Protection, erasure and auditing of personal data."""
