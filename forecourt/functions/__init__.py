"""Column expressions: text keys, number parsing, header names and name similarity."""
