"""Evaluation metrics for scores, recommendation lists, entries and segmentations."""
