"""Domain-agnostic building blocks for distributed processing."""
