"""Column expressions: cleaning, parsing, classification and geometry."""
