"""Explicit schemas, readers for the raw inputs and restart-safe storage for results."""
