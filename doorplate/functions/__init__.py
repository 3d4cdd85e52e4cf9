"""Column expressions for text cleaning, value parsing, address comparison and geometry."""
