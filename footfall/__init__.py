"""Spark analytics for web access logs, mobile base-station feeds and plain text."""

__version__ = "0.1.0"
