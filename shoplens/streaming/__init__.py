"""Continuously maintained aggregates (Structured Streaming)."""
