"""Helpers shared across jobs."""
