"""Streaming and batch analytics for an online shop's event topic, built on PySpark."""

__version__ = "0.1.0"
