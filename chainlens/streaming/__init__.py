"""Structured Streaming jobs over landed raw tables.

Each job reads the landing folder as a file stream (in landing order), keeps
its progress in a checkpoint folder, and writes an output table that a
restart neither loses rows from nor repeats rows in.
"""
