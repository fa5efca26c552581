"""DataFrame transformations that do not start streams or write to destinations."""
