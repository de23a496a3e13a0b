"""Loading, auditing and cleaning the raw tables."""
