"""DataFrame transformations for auction tables."""
