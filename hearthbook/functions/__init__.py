"""Column expressions for dates, amounts, keys, text matching and the classification rules."""
