"""Column -> Column expressions: parsing, labels, time helpers."""
