"""Spark analytics for subscription video: audits, recommendations, churn and personas."""

__version__ = "0.1.0"
