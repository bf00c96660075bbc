"""Reusable column expressions, join helpers and distributed ranking."""
