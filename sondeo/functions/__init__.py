"""Column -> Column building blocks (text, numbers, dates)."""
