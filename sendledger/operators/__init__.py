"""DataFrame transformations that parse, validate, clean and summarise reports."""
