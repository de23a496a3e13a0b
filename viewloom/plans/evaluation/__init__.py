"""Offline evaluation of recommenders and the recommendation lists they served."""
