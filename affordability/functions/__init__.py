"""Column expressions: exact rounding and growth, labels and pattern filters."""
