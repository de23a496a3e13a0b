"""Scalable, skew-tolerant joins, ranks, quantiles and n-tiles."""
