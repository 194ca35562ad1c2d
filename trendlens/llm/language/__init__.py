"""Word-level language identification."""
