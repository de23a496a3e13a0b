"""Streaming jobs that incrementally update a table and return it."""
