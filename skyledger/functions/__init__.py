"""Column expressions, plus scalar helpers for statistical tests."""
