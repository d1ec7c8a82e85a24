"""Typed tables and reports built as Spark plans over the landed raw tables."""
