"""Column expressions for timestamps, numeric cells, dates, trade classification and ratios."""
