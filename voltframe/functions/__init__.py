"""Column-level expressions: time handling, number parsing and feature arithmetic."""
