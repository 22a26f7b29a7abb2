"""DataFrame transformations for ratings and models."""
