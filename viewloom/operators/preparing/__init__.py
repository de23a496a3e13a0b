"""Validation, cleaning, aggregation and splitting of the logs."""
