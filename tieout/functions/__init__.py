"""Column expressions for parsing text, dates and amounts, building keys and comparing values."""
