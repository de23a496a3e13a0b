"""Publisher metrics and subscription status."""
