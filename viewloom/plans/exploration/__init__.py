"""Summary statistics and chart data for exploratory analysis of the viewing data."""
