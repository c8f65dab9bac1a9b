"""Column-level helpers for SQL expressions, window frames, text and tail probabilities."""
