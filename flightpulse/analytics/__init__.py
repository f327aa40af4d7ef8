"""Read-only air traffic analytics, implemented as DataFrame transformations."""
