"""Column expressions: cleaning, parsing and small derived values."""
