"""Functions: header rules and column expressions."""
