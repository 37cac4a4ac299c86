"""Sketch-based approximate aggregations that accept a bounded error to avoid shuffling every ID."""
