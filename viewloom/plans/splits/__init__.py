"""Train and test splits of views and ratings."""
