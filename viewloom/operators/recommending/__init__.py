"""Item similarities and the recommenders built on them."""
