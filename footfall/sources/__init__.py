"""Readers and parsers that turn raw files and lines into typed rows."""
