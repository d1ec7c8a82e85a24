"""Reusable DataFrame operators: deduplication, top-k, ordered windows, graphs, checks."""
