"""Batch recommendation jobs, each serving all its users in a single run."""
