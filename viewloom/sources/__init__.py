"""I/O for input tables, intermediate tables and job results."""
