"""Storage, feed normalization and denormalized views for the eight warehouse tables."""
