"""Campaign metrics computed from the fact table."""
