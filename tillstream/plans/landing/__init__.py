"""Ingestion of raw records into the events table, and maintenance of its integrity."""
