"""Churn labels, features and models."""
