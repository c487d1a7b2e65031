"""Column expressions: raw text parsers and numeric helpers."""
