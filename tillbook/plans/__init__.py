"""Business logic as DataFrame transformations, one package per domain."""
