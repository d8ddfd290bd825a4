"""Column expressions: null tokens, number parsing, list tokens, labels and display text."""
