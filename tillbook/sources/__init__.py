"""Access to raw source tables and storage for built tables."""
