"""Item features and item-item similarity."""
