"""Jobs that build and validate competition submissions."""
