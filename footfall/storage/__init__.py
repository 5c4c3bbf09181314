"""Sinks for text reports, tables and scratch data, all published atomically."""
