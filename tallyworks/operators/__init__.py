"""DataFrame transformations that implement the finance business rules."""
