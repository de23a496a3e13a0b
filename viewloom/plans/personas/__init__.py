"""User profiles, segments and personas."""
