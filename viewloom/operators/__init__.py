"""DataFrame transformations used as building blocks for the jobs."""
