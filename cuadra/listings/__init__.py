"""Simple, single-purpose operational queries, with one module per domain."""
