"""Structured Streaming jobs that keep the price table and indices current."""
