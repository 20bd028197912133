"""Readers of landed API responses (one row per request, payload kept whole)."""
