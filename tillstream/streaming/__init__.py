"""Structured Streaming jobs. Each ``start_`` function takes a ``StreamApp`` and its sinks."""
