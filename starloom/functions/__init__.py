"""Column expressions for string parsing, date arithmetic, money and comparisons."""
