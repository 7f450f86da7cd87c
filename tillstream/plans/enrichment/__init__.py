"""Event enrichment with user profiles, and maintenance of the user table."""
