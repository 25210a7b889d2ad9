"""DataFrame-to-DataFrame transformations. None of them reads the current time or modifies a table."""
