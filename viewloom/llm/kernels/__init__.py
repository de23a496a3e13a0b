"""NumPy routines that tasks run on a bounded amount of text at a time."""
