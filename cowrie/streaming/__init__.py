"""Structured Streaming loads of the facts from landing files."""
